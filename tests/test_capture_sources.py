"""Listing a capture store and reading decoded flow files from it.

The folder, router names and flow rows are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

from flowmatrix.operators.captures import capture_catalog
from flowmatrix.schemas import CAPTURE_COLUMNS
from flowmatrix.sources.captures import list_capture_store, read_decoded_flows


def _write(path: str, rows: list[dict]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write(",".join(CAPTURE_COLUMNS) + "\n")
        for row in rows:
            out.write(",".join(str(row.get(c, "")) for c in CAPTURE_COLUMNS) + "\n")


def test_store_listing_and_decoded_flows(spark):
    root = tempfile.mkdtemp(prefix="run-capture-")
    flow = {"ts": "2026-03-01T00:00:01.000000Z", "te": "2026-03-01T00:00:02.500000Z", "td": 1.5,
            "pr": "TCP", "ipkt": "  3", "ibyt": 4500, "opkt": 0, "obyt": 0, "sas": 64512,
            "das": 4200000001, "ra": "192.0.2.1", "exid": 1}
    late = dict(flow, ts="2026-02-28T23:58:00.000000Z")
    _write(f"{root}/r.one/ipv4/nfcapd.202603010000", [flow, late])
    _write(f"{root}/r.one/ipv4/nfcapd.202603010005.csv", [flow])
    _write(f"{root}/r.one/nfcapd.202603010000", [flow])          # legacy file beside ipv4/
    _write(f"{root}/r.two/nfcapd.202603020000", [flow])
    open(f"{root}/r.two/nfcapd.current.77", "w").close()         # still being written

    open(f"{root}/r.two/nfcapd.202603030000", "w").close()       # an empty first slot still makes its day ready

    listing = list_capture_store(spark, root)
    paths = [r.path for r in listing.collect()]
    assert len(paths) == 6 and any(p.endswith("nfcapd.current.77") for p in paths)  # empty files count too
    catalog = sorted((r.router, str(r.flow_day), r.slot) for r in capture_catalog(listing, root).collect())
    assert catalog == [("r.one", "2026-03-01", "0000"), ("r.one", "2026-03-01", "0005"),
                       ("r.two", "2026-03-02", "0000"), ("r.two", "2026-03-03", "0000")]

    flows = read_decoded_flows(spark, [f"{root}/r.one", f"{root}/r.two/nfcapd.202603020000"], root=root)
    rows = flows.collect()
    assert len(rows) == 5
    assert {r.router for r in rows} == {"r.one", "r.two"}
    assert all(str(r.flow_day) in ("2026-03-01", "2026-03-02") for r in rows)
    assert {r.ipkt for r in rows} == {3}
    assert sum(1 for r in rows if r.ts.day == 28) == 1   # a late row keeps its file's day
