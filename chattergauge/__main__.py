"""Entry point for `python -m chattergauge` and `spark-submit`."""

from chattergauge.cli.main import main

main()
