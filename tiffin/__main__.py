"""Entry point for ``python -m tiffin``."""

from tiffin.cli import main

raise SystemExit(main())
