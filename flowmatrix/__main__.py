"""Command line: run one job over a tables folder and show or save its result.

    python -m flowmatrix list
    python -m flowmatrix run_month /data/tables --month 202603 --out /data/out/matrix
    spark-submit -m flowmatrix traffic_matrix /data/tables --show 20

Keyword arguments of a job are given as ``--name value``; lists take
comma-separated values (``--routers pe0.akl,pe1.wlg``).
"""

from __future__ import annotations

import argparse
import inspect
import re
import sys

from flowmatrix.jobs import flows, pairs, pipelines, registry, report

MODULES = (registry, flows, pairs, report, pipelines)


def jobs() -> dict:
    """Public functions of the job modules that take (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _coerce(text: str, parameter: inspect.Parameter):
    """A command-line value as the type that the parameter declares or its default has."""
    kind, default = str(parameter.annotation), parameter.default
    if isinstance(default, (tuple, list)) or re.search("list|tuple|Sequence|Iterable", kind):
        whole = bool(re.search(r"\bint\b", kind)) or bool(default) and all(isinstance(v, int) for v in default)
        return [int(v) if whole else v for v in text.split(",")]
    if isinstance(default, bool):
        if text.lower() not in ("1", "0", "true", "false", "yes", "no"):
            raise ValueError(f"{text!r} is neither true nor false")
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, (int, float)):
        return type(default)(text)
    return text


def _arguments(words: list[str], parameters) -> dict:
    """Keyword arguments from ``--name value`` pairs; a bare ``--name`` switches a true-or-false parameter on."""
    found, words = {}, list(words)
    while words:
        flag = words.pop(0)
        name = flag.lstrip("-").replace("-", "_")
        if not flag.startswith("--") or name not in parameters:
            raise ValueError(f"unknown argument {flag}")
        if words and not words[0].startswith("--"):
            found[name] = _coerce(words.pop(0), parameters[name])
        elif isinstance(parameters[name].default, bool):
            found[name] = True
        else:
            raise ValueError(f"{flag} needs a value")
    return found


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    table = jobs()
    if not argv or argv[0] in ("list", "-h", "--help"):
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    parser = argparse.ArgumentParser(prog="flowmatrix")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--show", type=int, default=20)
    known, extra = parser.parse_known_args(argv)
    fn = table[known.job]
    try:
        kwargs = _arguments(extra, inspect.signature(fn).parameters)
    except ValueError as wrong:
        parser.error(f"{known.job}: {wrong}")

    from flowmatrix.session import build_session

    spark = build_session(f"flowmatrix-{known.job}")
    result = fn(spark, known.tables_dir, **kwargs)
    if known.out:
        writer = result.write.mode("overwrite")
        if known.format == "csv":
            writer = writer.option("header", True).option("escape", '"')
        writer.format(known.format).save(known.out)
    else:
        result.show(known.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
