"""Entry point for ``python -m filingferry``."""

from filingferry.cli import main

raise SystemExit(main())
