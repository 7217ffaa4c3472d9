"""Run a corpus report by name: ``python -m tallyhouse.llm <report> --input-dir ... --save ...``."""

from tallyhouse.cli import main
from tallyhouse.llm import reports

if __name__ == "__main__":
    main(modules=[reports])
