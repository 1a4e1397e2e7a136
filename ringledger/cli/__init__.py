"""Command-line interface: ``python -m ringledger <command> --warehouse <folder> ...``."""
