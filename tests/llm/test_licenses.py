from tessera.llm.licenses import NOTICES, Notices, file_licenses


def test_notices_and_the_nearest_licence_file_above(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = {"LICENSE": mit, "a/COPYING": "Terms\n" + gpl, "a/b/c.py": None, "a/b/d.py": "x = 1\n# Licensed under CC BY-NC 4.0.\ny = 2", "e/f.py": "",
             "a/LICENSE.txt": "nothing of the kind", "ab/g.py": "text " * 50_000, "license-notes/h.py": "We talk about the license of version 3."}
    table = spark.createDataFrame([(p, t, "x") for p, t in files.items()] + [(None, mit, "x"), (None, "no", "x"), ("e/f.py", "", "x")],
                                  "path string, text string, license string")
    rows = file_licenses(table).collect()
    got = {r.path: (r.license, r.basis, r.source) for r in rows if r.path}
    assert got == {
        "LICENSE": ("MIT", "notice", "LICENSE"), "a/COPYING": ("GPL-3.0", "notice", "a/COPYING"),
        "a/b/c.py": ("GPL-3.0", "directory", "a/COPYING"), "a/b/d.py": ("CC-BY-NC-4.0", "notice", "a/b/d.py"),
        "a/LICENSE.txt": ("GPL-3.0", "directory", "a/COPYING"), "e/f.py": ("MIT", "directory", "LICENSE"),
        "ab/g.py": ("MIT", "directory", "LICENSE"), "license-notes/h.py": ("MIT", "directory", "LICENSE")}
    assert len(rows) == 11 and {r.license for r in rows if not r.path} == {"MIT", None}
    assert file_licenses(table.limit(0)).count() == 0
    assert {r.license for r in file_licenses(table, notices=[]).collect()} == {None}


def test_versions_and_variants_are_told_apart():
    # Made up for the test: headers as such files usually have them.
    header = ("# Copyright (C) 2001 A. Nobody\n#\n# This library is free software; you can redistribute it and/or\n# modify it under the terms of the "
              "GNU {} General Public\n# License as published by the Free Software Foundation; either\n# version {} of the License, or (at your "
              "option) any later version.\n#\nimport x")
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
    known = Notices(NOTICES)
    for text, name in [
            (header.format("Lesser", "2.1"), "LGPL-2.1"), (header.format("", "2"), "GPL-2.0"), (header.format("Affero", "3"), "AGPL-3.0"),
            (header.format("Affero", "2"), None), ("GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nCopyright", "GPL-2.0"),
            ("Licensed under CC BY 4.0.", "CC-BY-4.0"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
            ("licensed under a Creative Commons Attribution-Noncommercial-Share Alike 3.0 License", "CC-BY-NC-SA-3.0"),
            ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that "
             "the above\ncopyright notice and this permission notice appear in all copies.", "ISC"),
            (bsd + "1. Redistributions of source code", "BSD-2-Clause"), (bsd + "3. may be used to endorse or\npromote products", "BSD-3-Clause"),
            ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"), ("/* SPDX-License-Identifier: MIT OR ISC */", "MIT OR ISC"),
            ("Released under the Foo License.", None), ("to the of and for it " * 50 + "software", None)]:
        assert known.best(text, False)["license"] == name, text


def test_notices_that_name_several_licences_or_deny_one():
    # Made up for the test, after sentences that such files have.
    gpl = "This program is free software; you can redistribute it and/or modify\n it under the terms of the GNU General Public License version 2 as\n published by the Free Software Foundation."
    known = Notices(NOTICES)
    for text, name in [
            (gpl, "GPL-2.0"), ("GNU General Public License version 2 only", "GPL-2.0"), ("Dual licensed under GPL v2 and MIT License", "GPL-2.0 OR MIT"),
            ("Apache License, Version 2.0 or the MIT license", "Apache-2.0 OR MIT"),
            ("Licensed under either of the Apache License, Version 2.0 or the MIT license", "Apache-2.0 OR MIT"),
            ("Licensed under the MIT License and the ISC License.", "MIT AND ISC"), ("This project is not released under the MIT License.", None),
            ("This is not released under the MIT License or the ISC License.", None), ("Released under the MIT License and/or thanks.", "MIT")]:
        assert known.best(text, False)["license"] == name, (text, known.best(text, False))
