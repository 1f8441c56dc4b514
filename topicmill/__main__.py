"""Run a job with `python -m topicmill`, or pass this file to `spark-submit`."""

from topicmill.cli import main

if __name__ == "__main__":
    main()
