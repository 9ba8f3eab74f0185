"""Cutting solved structures into single protein chains, as the search tool takes them.

A solved structure can hold several models and chains, ions and waters, atoms at alternate places
and inserted residues. Each protein chain of the first model becomes a file of its own, without
those, and with its residues numbered from 1.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHAINS = "dataset string, path string, chain string, n_residues bigint, content string"


def protein_chains(content: str) -> list[tuple[str, int, str]]:
    """Chain letter, number of residues and text of each protein chain, in file order.

    Columns count from 1: atom name 13-16, chain 22, residue number with insertion code 23-27. Of
    atoms that share name and residue the first is kept. A chain is a protein if it has an alpha
    carbon.
    """
    chains: dict[str, dict] = {}
    for line in content.split("\n"):
        line = line.removesuffix("\r")
        if line.startswith("ENDMDL"):
            break
        if not line.startswith("ATOM") or len(line) < 54:
            continue
        chain = chains.setdefault(line[21], {"atoms": set(), "residues": {}, "lines": [], "protein": False})
        name, residue = line[12:16], line[22:27]
        if (name, residue) in chain["atoms"]:
            continue
        chain["atoms"].add((name, residue))
        number = chain["residues"].setdefault(residue, len(chain["residues"]) + 1)
        chain["lines"].append(f"{line[:22]}{number:>4} {line[27:]}")
        chain["protein"] |= name == " CA "
    return [(letter, len(c["residues"]), "\n".join([*c["lines"], "END", ""])) for letter, c in chains.items() if c["protein"]]


def _split(batches):
    names = [column.split()[0] for column in CHAINS.split(", ")]
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
    for batch in batches:
        for dataset, path, content in zip(*(column.to_pylist() for column in batch.columns)):
            rows = [(dataset, path, *chain) for chain in protein_chains(content or "")]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def split_chains(files: DataFrame) -> DataFrame:
    """One row per protein chain of each ``dataset, path, content`` file; files without one have no row."""
    return files.select("dataset", "path", "content").mapInArrow(_split, CHAINS)


def chain_file(path, chain):
    """A distinct file name for a chain: letters by themselves, others and upper case by their code.

    File systems that ignore case would mix up chains ``A`` and ``a``.
    """
    name = F.regexp_replace(F.substring_index(path, "/", -1), r"\.pdb$", "")
    plain = chain.rlike("^[A-Z0-9]$")
    return F.concat(name, F.lit("_chain-"), F.when(plain, chain).otherwise(F.concat(F.lit("x"), F.lower(F.hex(F.encode(chain, "UTF-8"))))), F.lit(".pdb"))
