"""Command line: ``python -m monsoon <job> <paths...>`` (or through spark-submit)."""

from __future__ import annotations

import argparse

from monsoon.plans.runs import RUNS
from monsoon.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="monsoon", description="Run a weather reporting job from input to output paths.")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (fn, args) in RUNS.items():
        p = sub.add_parser(name, help=(fn.__doc__ or "").splitlines()[0])
        for a in args:
            p.add_argument(a)
    opts = parser.parse_args(argv)
    fn, args = RUNS[opts.job]
    spark = build_session(f"monsoon-{opts.job}")
    fn(spark, *[getattr(opts, a) for a in args])


if __name__ == "__main__":
    main()
