"""Multi-step plans: the ordered catalog loads, guarded inserts, removals and reports."""
