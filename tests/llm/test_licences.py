"""Licence texts and notices are found whatever their spelling."""

from importlib import resources

from foldscope.llm import licences


def test_texts_and_notices(spark):
    mit = "The   text:\nCopyright (c) 2020 A Person\n" + licences.TEXTS["MIT"]
    rows = {
        1: "A story.\nlicenced under CC BY-NC 4.0\nThe end.",
        2: "MIT\n\nCopyright 1999 Somebody\n",
        3: licences.TEXTS["ISC"].upper().replace(" ", "  "),
        4: mit,
        5: "We say that it is licensed under CC BY-NC 4.0 in the middle of a line.",
        6: None,
        7: " \n...",
        8: "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License.",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows.items()], "doc_id long, text string, licence string")
    got = {r.id: (r.licences, r.whole) for r in licences.licences(docs).collect()}
    assert got == {
        1: (["CC-BY-NC-4.0"], False), 2: ([], False), 3: (["ISC"], True), 4: ([], False), 5: ([], False),
        6: ([], False), 7: ([], False), 8: (["Apache-2.0", "MIT"], False),
    }


def test_own_texts_repeated_ids_and_empty_table(spark):
    known = licences.known_licences(spark, {"House": ["For our organisation, only!"]})
    docs = spark.createDataFrame([(1, "FOR OUR ORGANIZATION ONLY")] * 2 + [(None, "other")], "doc_id long, text string")
    assert sorted(r.licences for r in licences.licences(docs, known).collect()) == [[], ["House"], ["House"]]
    assert licences.licences(docs.limit(0)).count() == 0


def test_whole_licence_files(spark):
    folder = resources.files("foldscope.llm").joinpath("licence_texts")
    files = {licence: folder.joinpath(f"{licence}.txt").read_text() for licence in [*licences.CUTS, "BSD-2-Clause", "BSD-3-Clause"]}
    rows = list(files.items())
    rows += [(licence, text[text.index(licences.CUTS[licence][0][-1]):]) for licence, text in files.items() if licence in licences.CUTS]
    # The copyright holder is made up for this test.
    holder = "\n\nCopyright (c) 2020 A Person\n"
    rows += [("MIT", "MIT License" + holder + licences.TEXTS["MIT"]), ("ISC", "ISC License" + holder + licences.TEXTS["ISC"])]
    rows += [("BSD-3-Clause", "BSD 3-Clause License" + holder + "All rights reserved.\n\n" + files["BSD-3-Clause"])]
    # Other line breaks make no difference.
    rows += [("MPL-2.0", files["MPL-2.0"].replace(" copyright", "\ncopyright"))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r.id: (r.whole, r.licences) for r in licences.licences(docs).collect()}
    for i, (licence, _) in enumerate(rows):
        assert got[i][0] and licence in got[i][1], (i, licence)
