"""Account history: change feeds, audit trails and incrementally merged tables."""
