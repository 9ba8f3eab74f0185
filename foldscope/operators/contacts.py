"""Contacts between residues, and how well the tool's domains respect them.

A protein's residues are sorted into a grid of cells as wide as the contact distance, so only
residues of neighbouring cells are compared. Coordinates are whole millionths, which makes
distances exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldscope.functions import is_decimal, strip_suffix, file_name
from foldscope.operators.audit import INPUT_SUFFIX
from foldscope.operators.structures import ca_lines, parse_domain_ranges

#: Residues touch below this distance if their numbers differ by more than ``APART``.
REACH, APART = 8.0, 3

_UNIT = 1_000_000
_COORDINATES = {"x": 31, "y": 39, "z": 47}  # first of eight columns


def contacts(number: np.ndarray, place: np.ndarray, reach: float = REACH, apart: int = APART) -> np.ndarray:
    """Pairs of positions of touching residues, each once; ``place`` holds x, y, z in millionths."""
    if len(number) == 0:
        return np.empty((0, 2), np.int64)
    limit = int(round(reach * _UNIT))
    cell = (place - place.min(axis=0)) // limit
    width = cell.max(axis=0) + 3
    code = (cell[:, 0] * width[1] + cell[:, 1]) * width[2] + cell[:, 2]
    order = np.argsort(code, kind="stable")
    ranked = code[order]
    pairs = []
    for x, y, z in ((x, y, z) for x in (0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1) if (x, y, z) >= (0, 0, 0)):
        # Half of the neighbours are enough, as the others see this cell as theirs.
        other = code + (x * width[1] + y) * width[2] + z
        first, last = np.searchsorted(ranked, other, "left"), np.searchsorted(ranked, other, "right")
        size = last - first
        a = np.repeat(np.arange(len(code)), size)
        b = order[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)]
        if (x, y, z) == (0, 0, 0):
            a, b = a[a < b], b[a < b]
        away = np.abs(place[a] - place[b])
        near = (np.abs(number[a] - number[b]) > apart) & (away < limit).all(axis=1)
        a, b, away = a[near], b[near], away[near]
        near = (away * away).sum(axis=1) < limit * limit
        pairs.append(np.stack([a[near], b[near]], axis=1))
    return np.concatenate(pairs)


def _table(residues: pa.StructArray | None) -> np.ndarray:
    """Number, x, y and z of each residue of a protein, one row each."""
    if residues is None:
        return np.empty((0, 4), np.int64)
    fields = dict(zip((f.name for f in residues.type), residues.flatten()))
    return np.stack([fields[name].to_numpy().astype(np.int64) for name in ("number", *_COORDINATES)], axis=1)


def _checked(reach: float, apart: int):
    def check(batches):
        for batch in batches:
            rows = []
            for dataset, residues, domains in zip(*(batch.column(c) for c in ("dataset", "residues", "domains"))):
                # Residues stay in Arrow's arrays: as Python objects, those of a batch would take many times the room.
                table = _table(residues.values)
                dataset, domains = dataset.as_py(), domains.as_py()
                number = table[:, 0]
                a, b = contacts(number, table[:, 1:], reach, apart).T
                for domain in domains:
                    inside = np.zeros(len(number), bool)
                    for part in domain["ranges"]:
                        inside |= (number >= part["start_res"]) & (number <= part["end_res"])
                    inner, outer = int((inside[a] & inside[b]).sum()), int((inside[a] ^ inside[b]).sum())
                    rows.append((dataset, domain["query"], int(inside.sum()), inner, outer))
            kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["dataset", "query", "n_residues", "inner_contacts", "outer_contacts"])

    return check


def check_domain_boundaries(files: DataFrame, segments: DataFrame, reach: float = REACH, apart: int = APART) -> DataFrame:
    """Contacts within each domain and across its border, for domains whose structure file exists.

    Returns ``dataset, query, n_residues, inner_contacts, outer_contacts, inner_share``; the share
    is null without contacts. Each file is reduced to its coordinates before it meets its domains.
    """
    text = {axis: (lambda line, at=at: F.trim(F.substring(line, at, 8))) for axis, at in _COORDINATES.items()}
    whole = F.filter(ca_lines(F.col("content")), lambda line: is_decimal(text["x"](line)) & is_decimal(text["y"](line)) & is_decimal(text["z"](line)))

    def residue(line):
        number = F.trim(F.substring(line, 23, 4)).cast("int").alias("number")
        return F.struct(number, *[(read(line).cast("decimal(15,6)") * _UNIT).cast("long").alias(axis) for axis, read in text.items()])

    structures = files.filter(F.col("path").endswith(INPUT_SUFFIX)).select(
        "dataset", strip_suffix(file_name("path"), INPUT_SUFFIX).alias("filename"), F.transform(whole, residue).alias("residues")
    )
    ranges = parse_domain_ranges(segments).groupBy("dataset", "filename", "query").agg(F.collect_list(F.struct("start_res", "end_res")).alias("ranges"))
    domains = ranges.groupBy("dataset", "filename").agg(F.collect_list(F.struct("query", "ranges")).alias("domains"))
    found = structures.join(domains, ["dataset", "filename"]).select("dataset", "residues", "domains")
    counts = found.mapInArrow(_checked(reach, apart), "dataset string, query string, n_residues bigint, inner_contacts bigint, outer_contacts bigint")
    both = F.col("inner_contacts") + F.col("outer_contacts")
    return counts.withColumn("inner_share", F.when(both > 0, F.col("inner_contacts") / both))
