"""Record linkage and entity resolution for accounts and customer keys."""
