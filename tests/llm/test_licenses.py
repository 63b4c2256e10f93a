from vigil.llm import licenses

MIT = licenses.WORDINGS[1][1]


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", licenses.licenses(docs.text).alias("found")).collect()
    return [[(f["license"], f["differences"], text[f["start"] : f["end"]]) for f in r["found"]] for r, text in zip(sorted(rows), texts)]


def test_notices_are_found_whatever_surrounds_them(spark):
    words = "un texte é 😀 quelconque " * 400
    texts = [None, "", words, f"{words}\nReleased under the MIT License.", "# LICENSED under the\n# apache license, version 2.0.\n" + words + "\n\n\n\n\nLicensed under CC BY-NC 4.0."]
    assert found(spark, texts) == [
        [],
        [],
        [],
        [("MIT", "", "Released under the MIT License")],
        [("Apache-2.0", "", "LICENSED under the\n# apache license, version 2.0"), ("CC-BY-NC-4.0", "", "Licensed under CC BY-NC 4.0")],
    ]


def test_another_word_in_a_notice_is_another_license(spark):
    texts = ["This work is licensed under the GNU General Public License, version 2.", "This work is licensed under the GNU General Public License, version 7.", "Released under the XYZ License.", "A driving license is needed. Copyright reserved."]
    assert found(spark, texts) == [[("GPL-2.0", "", "licensed under the GNU General Public License, version 2")], [], [], []]


def test_long_texts_may_differ_a_little(spark):
    wrapped = MIT.replace("this software and", "the software and").replace(", sublicense,", ",").replace(" ", "\n")
    (license, differences, text), = found(spark, ["Copyright 2020 A. Author\n" + wrapped + "\nmore text"])[0]
    assert license == "MIT" and differences == "-this +the -sublicense" and text.startswith("Permission")


def test_every_wording_is_found_among_parts_of_others(spark):
    """Whichever wordings the passage saves more bytes with, the complete one is confirmed."""
    parts = " and ".join(" ".join(text.split()[:-1]) for _, text in licenses.WORDINGS[3:8])
    results = found(spark, [f"{text} {parts}" for _, text in licenses.WORDINGS])
    for (name, _), licenses_found in zip(licenses.WORDINGS, results):
        assert name in [license for license, _, _ in licenses_found]


def test_wordings_have_a_cue():
    assert all(licenses.re.search(licenses.CUE, text, licenses.re.IGNORECASE) for _, text in licenses.WORDINGS)


def test_a_passage_may_hold_thousands_of_notices(spark):
    notices = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", MIT] * 1500
    text = "\n".join(f"package {i}: {notice}" for i, notice in enumerate(notices))
    assert [license for license, _, _ in found(spark, [text])[0]] == ["MIT", "Apache-2.0", "MIT"] * 1500


def test_the_words_that_name_a_license_decide(spark):
    """However long a notice is, one other name or version makes it another license."""
    gpl = next(text for name, text in licenses.WORDINGS if name == "GPL-3.0-or-later")
    texts = {
        gpl: ["GPL-3.0-or-later"],
        gpl.replace("General", "Affero General"): ["AGPL-3.0-or-later"],
        gpl.replace("General", "Lesser General"): ["LGPL-3.0-or-later"],
        gpl.replace("General", "Library General").replace("version 3", "version 2"): ["LGPL-2.0-or-later"],
        gpl.replace("program", "library"): ["GPL-3.0-or-later"],
        gpl.replace("version 3", "version 2"): ["GPL-2.0-or-later"],
        gpl.replace("version 3", "version 7"): [],
        gpl.replace("General", "Affero General").replace("version 3", "version 1"): [],
    }
    assert [[license for license, _, _ in x] for x in found(spark, list(texts))] == list(texts.values())


def test_usual_notices_are_found_in_other_words(spark):
    texts = {
        "Licensed under the MIT License.": ["MIT"],
        "Distributed under the terms of the MIT licence": ["MIT"],
        "Licensed under the MIT-0 License": [],
        "This project is licensed under the BSD 2-Clause License": ["BSD-2-Clause"],
        "Licensed under the BSD 4-Clause License": [],
        "Published under the ISC license.": ["ISC"],
        "Licensed under GPLv3": ["GPL-3.0"],
        "Licensed under the GPLv3+": ["GPL-3.0-or-later"],
        "Licensed under the GNU Lesser General Public License, version 2.1": ["LGPL-2.1"],
        "Licensed under the Apache License, Version 1.1": [],
        "Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": ["CC-BY-SA-3.0"],
        "// SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.": ["Unlicense"],
    }
    assert {text: [license for license, _, _ in x] for text, x in zip(texts, found(spark, list(texts)))} == texts


ZLIB = next(text for name, text in licenses.WORDINGS if name == "Zlib")
UNLICENSE = next(text for name, text in licenses.WORDINGS if name == "Unlicense")


def test_layout_does_not_matter(spark):
    import textwrap

    column = textwrap.indent(textwrap.fill(ZLIB, 28), " " * 12 + "// ")
    texts = {f"code {{}}\n{column}\nmore()": ["Zlib"], UNLICENSE.replace("public domain", "public\n# domain"): ["Unlicense"]}
    assert [[license for license, _, _ in x] for x in found(spark, list(texts))] == list(texts.values())


def test_titles_and_several_licenses(spark):
    texts = {
        "License: MIT": ["MIT"],
        "MIT License\n\nCopyright (c) A. Author": ["MIT"],
        "Dual licensed under MIT and GPL.": ["MIT", "GPL-1.0-or-later"],
        "SPDX-License-Identifier: MIT OR Apache-2.0 OR GPL-2.0-or-later": ["MIT", "Apache-2.0", "GPL-2.0-or-later"],
        "Licensed under the GPL version 7": [],
        "A copyright note. The GPL is long.": [],
    }
    assert {text: [license for license, _, _ in x] for text, x in zip(texts, found(spark, list(texts)))} == texts


def test_the_ranking_decides_what_is_confirmed_first(monkeypatch):
    text = "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    scanner = licenses.Scanner()
    assert len(scanner.scan(text)) == 1 and scanner.scan(text)[0]["end"] == len(text)
    ranked = scanner.ranked
    monkeypatch.setattr(scanner, "ranked", lambda passage: ranked(passage)[::-1])
    assert scanner.scan(text)[0]["end"] < len(text)


def test_repeated_rows_and_an_empty_table(spark):
    assert found(spark, ["License: MIT"] * 3) == [[("MIT", "", "License: MIT")]] * 3
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert nothing.select(licenses.licenses(nothing.text)).collect() == []
