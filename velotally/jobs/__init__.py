"""Jobs that read a ``Dataset`` and write to a ``Warehouse``. Each is safe to rerun after an interruption."""
