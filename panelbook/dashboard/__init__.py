"""Dashboard tables, computed for a single selection or for a batch of saved selections."""
