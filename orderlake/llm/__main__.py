"""Run the corpus CLI through `python -m orderlake.llm` or `spark-submit`."""

from orderlake.llm.cli import main

if __name__ == "__main__":
    main()
