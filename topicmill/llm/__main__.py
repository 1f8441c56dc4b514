"""Command-line interface for the corpus operators: `python -m topicmill.llm --help`."""

from collections.abc import Sequence

from topicmill import cli
from topicmill.llm import commands


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    description = "Spark jobs that turn a text corpus into training data."
    cli.run(
        cli.build_command_parser(
            cli.get_module_functions(commands), "topicmill.llm", description
        ),
        argv,
    )


if __name__ == "__main__":
    main()
