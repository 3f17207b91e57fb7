"""What jobs need around their plans: a session, shared folders, sizes and concurrency."""
