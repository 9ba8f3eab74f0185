import os
import sys
import tempfile
import textwrap

import pytest

from foldscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="foldscope-tests-")
    session = build_session(
        "foldscope-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="foldscope-case-")


# A made-up stand-in for the domain-search tool, written for these tests: it logs each call,
# fails when an input holds the word POISON, and otherwise writes one hit per file.
FAKE_TOOL = textwrap.dedent(
    """
    import glob, os, sys
    pattern, prefix, log = sys.argv[1], sys.argv[2], sys.argv[3]
    paths = sorted(glob.glob(pattern)) if "*" in pattern else [pattern]
    with open(log, "a") as f:
        f.write(",".join(os.path.basename(p) for p in paths) + "\\n")
    texts = {p: open(p).read() for p in paths}
    if any("POISON" in t for t in texts.values()):
        sys.exit(1)
    with open(prefix + "_search.tsv", "w") as f:
        f.write("query\\tdom_plddt\\tmetadata\\n")
        for p in paths:
            name = os.path.basename(p)[:-4]
            f.write(name + "_merizo_1\\t90.0\\t\\"{\\"\\"cath\\"\\":\\"\\"1.10\\"\\"}\\"\\n")
    with open(prefix + "_segment.tsv", "w") as f:
        f.write("filename\\tresult\\n")
        for p in paths:
            f.write(os.path.basename(p)[:-4] + "\\t1-10\\n")
    """
)


@pytest.fixture()
def fake(scratch):
    script = os.path.join(scratch, "fake_tool.py")
    with open(script, "w") as f:
        f.write(FAKE_TOOL)
    log = os.path.join(scratch, "calls.log")
    return [sys.executable, script, "{input}", "{output}", log], log
