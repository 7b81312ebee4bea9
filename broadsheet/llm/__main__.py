"""Entry point for ``python -m broadsheet.llm`` and spark-submit."""

import sys

from broadsheet.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
