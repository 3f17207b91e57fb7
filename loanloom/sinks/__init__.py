"""Writers for deliveries, their control files and the state tables persisted between runs."""
