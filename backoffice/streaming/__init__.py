"""Incremental and streaming maintenance of check totals."""
