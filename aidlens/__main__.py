"""Run a job with `python -m aidlens` or `spark-submit`."""

from aidlens.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
