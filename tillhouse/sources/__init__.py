"""Data sources and storage: source views, landing files and warehouse tables."""
