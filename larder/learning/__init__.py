"""Feature scaling, clustering and cluster evaluation for arbitrary numeric columns."""
