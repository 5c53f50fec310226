"""Licence notices in made-up texts."""

from __future__ import annotations

import pytest

from orderlake.llm.licence_texts import LICENCES
from orderlake.llm.licenses import scan_licenses, scan_text

GNU_NOTICE = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {} as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 */"""
BSD_2 = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#
# 1. Redistributions of source code must retain the above copyright notice."""
BSD_3 = BSD_2 + """
#
# 3. Neither the name of the copyright holder nor the names of its contributors
#    may be used to endorse or promote products derived from this software
#    without specific prior written permission."""


@pytest.mark.parametrize("licence", LICENCES, ids=lambda licence: licence.name)
def test_every_licence_is_known_by_its_names_and_passages(licence):
    stated = [*licence.passages, f"SPDX-License-Identifier: {licence.name}"]
    stated += [f"This project is licensed under the {title}." for title in (*licence.titles, *([licence.name] if licence.titles else []))]
    # Headings; a bare identifier says nothing of what it is for.
    stated += [title for title in licence.titles if " " in title]
    for text in stated:
        assert scan_text(f"Some text here.\n\n{text}\n\nMore text.")[1:] == ([licence.name], []), text


@pytest.mark.parametrize(
    ("text", "stated", "similar"),
    [
        ("This is not released under the MIT License.", [], []),
        ("It is not under the GPLv2 but under the MIT License.", ["MIT"], []),
        ("Licensed under the Apache License, Version 1.1.", [], ["Apache-2.0"]),
        ("a long list of things\n" * 30 + "Licensed under the Apache License, Version 1.1\nand more", [], ["Apache-2.0"]),
        ("Licensed under the Example License.", [], []),
        ("She has a driving licence and likes the sea very much in summer.", [], []),
        ("SPDX-License-Identifier: (MIT OR Apache-2.0)", ["Apache-2.0", "MIT"], []),
        ("Licensed under the Apache License, Version 2.0, or released under the MIT license", ["Apache-2.0", "MIT"], []),
        ("Copyright 2020, all rights\nreserved", ["all-rights-reserved"], []),
        (GNU_NOTICE.format("General Public License", "3"), ["GPL-3.0"], []),
        (GNU_NOTICE.format("Lesser General Public License", "2.1"), ["LGPL-2.1"], []),
        (GNU_NOTICE.format("Affero General Public License", "3"), ["AGPL-3.0"], []),
        (BSD_2, ["BSD-2-Clause"], []),
        (BSD_3, ["BSD-3-Clause"], []),
        (f"{BSD_2}\n\n{BSD_3}", ["BSD-2-Clause", "BSD-3-Clause"], []),
        ("Permission is hereby granted, free of charge, to any individual obtaining a copy of this software", [], ["MIT"]),
    ],
)
def test_notices(text, stated, similar):
    assert scan_text(text)[1:] == (stated, similar)


def test_whole_tables(spark):
    texts = {
        1: (None, []),
        2: ("", []),
        3: ("word " * 30_000 + "released under the MIT license. All rights reserved.", ["MIT", "all-rights-reserved"]),
        4: ("license " * 30_000, []),
        5: ("Released under the MIT License.\nReleased under the MIT License.", ["MIT"]),
    }
    docs = spark.createDataFrame([(k, t[0], "x") for k, t in texts.items()] + [(5, texts[5][0], "y")], "doc_id long, text string, licenses string")
    rows = scan_licenses(docs).collect()
    assert len(rows) == 6
    assert {r.doc_id: r.licenses for r in rows} == {k: t[1] for k, t in texts.items()}
    assert scan_licenses(docs.limit(0)).isEmpty()
