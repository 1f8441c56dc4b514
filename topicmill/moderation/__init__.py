"""Chat moderation: filter out messages from blocked senders and mask blocked words."""
