"""Notices and whole texts of the usual licences, stated independently of the known names."""

import pathlib

import pytest

from studyhub.llm.licenses import find_licenses

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
    "This article is made available under the terms of the Creative Commons Attribution License, version 2.0": "CC-BY-2.0",
    "Released under the MIT License.": "MIT",
    "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later",
    "License: GPLv3+": "GPL-3.0-or-later",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Distributed under the terms of the GNU Lesser General Public License v2.1": "LGPL-2.1-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "The source code is licensed under the Apache 2.0 licence": "Apache-2.0",
    "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.": "OFL-1.1",
    "Licensed under the Eclipse Public License 2.0": "EPL-2.0",
    "This database is made available under the Open Database License.": "ODbL-1.0",
    "Published under CC0 1.0 Universal license": "CC0-1.0",
    "Released under Apache-2.0.": "Apache-2.0",
    "Distributed under GPLv3.": "GPL-3.0-only",
    "This work is released under CC BY 4.0.": "CC-BY-4.0",
    "Available under the MPL 2.0.": "MPL-2.0",
}
NO_NOTICES = [
    "The MIT License", "This is not licensed under the MIT License.", "Licensed under the terms of our shop", "License", "Licensed under the license",
    "You need a driving licence.", "The book was published under a false name.", "Released under MITRE", "Licensed under the Apache License, Version 7.0.",
]


def test_usual_notices_are_named(spark):
    rows = list(enumerate([*NOTICES, *NO_NOTICES]))
    got = {r.doc_id: r.notices for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {t: got[i] for i, t in rows} == {t: [NOTICES[t]] if t in NOTICES else [] for _, t in rows}


def test_whole_texts_of_a_system_are_named(spark):
    folder = pathlib.Path("/usr/share/common-licenses")
    if not folder.is_dir():
        pytest.skip("no licence texts on this system")
    names = {
        "Apache-2.0": "Apache-2.0", "CC0-1.0": "CC0-1.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-2.1": "LGPL-2.1-only",
        "LGPL-3": "LGPL-3.0-only", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0", "GFDL-1.3": "GFDL-1.3-only", "Artistic": "Artistic-1.0-Perl",
    }
    texts = {f: (folder / f).read_text() for f in names if (folder / f).exists()}
    rows = [(f, t) for f, t in texts.items()] + [(f, t.split("END OF TERMS")[0].replace("https:", "http:")) for f, t in texts.items()]
    got = find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == sorted((f, names[f]) for f in [*texts, *texts])
