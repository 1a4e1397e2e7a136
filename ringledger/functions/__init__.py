"""Row-level business rules, code mappings and value decoders for the exports."""
