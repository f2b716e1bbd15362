"""Batch jobs for the product pipeline. They read and write named datasets in a ``Workspace``."""
