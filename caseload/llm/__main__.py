"""Entry point for the corpus operators, run with `python -m caseload.llm` or `spark-submit`."""

from caseload.llm.cli import main

if __name__ == "__main__":
    main()
