"""Command line: ``spark-submit -m cubereport <preset> <input> [<out_dir> [<scenario> ...]]``.

Also runnable as ``python -m cubereport ...``. Presets: standard, comprehensive,
baseline, soc and legacy.
"""

from __future__ import annotations

import argparse
import logging
import sys

from cubereport.plans.profiles import PRESETS
from cubereport.plans.run import run_preset
from cubereport.session import build_session


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cubereport", description="Write the report of a preset.")
    p.add_argument("preset", choices=PRESETS)
    p.add_argument("input_path", metavar="input")
    p.add_argument("out_dir", nargs="?")
    p.add_argument("scenarios", nargs="*")
    p.add_argument("--model", help="model name in the report")
    p.add_argument("--label", help="label in the file name")
    p.add_argument("--years", type=lambda text: tuple(map(int, text.split(","))), help="years to report, separated by commas")
    for name in ("items", "regions", "variables"):
        p.add_argument(f"--exclude-{name}", dest=f"excluded_{name}", type=lambda text: tuple(filter(None, text.split(","))),
                       help=f"report {name} to leave out, separated by commas")
    p.add_argument("--part-files", dest="single_file", action="store_false", help="write a folder of part files")
    return p


def main(argv: list[str] | None = None) -> int:
    try:
        settings = vars(parser().parse_intermixed_args(argv))
    except SystemExit as stop:
        return int(stop.code or 0)
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    spark = build_session(f"cubereport-{settings['preset']}")
    for f in run_preset(spark, **settings).files:
        print(f)
    return 0


if __name__ == "__main__":
    sys.exit(main())
