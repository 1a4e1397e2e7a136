"""Run one corpus operator from Parquet to a new folder: ``python -m ringledger.llm --help``."""

from ringledger.llm.cli import main

main()
