"""Writers: the append-only request store, summary versions, reports, exports."""
