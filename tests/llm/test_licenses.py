"""Licence rules on whole notices, single lines and texts without any."""

from trendstar.llm import licenses

APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.

Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution."""

GPL3 = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.

    You should have received a copy of the GNU General Public License
    along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""
GPL2 = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
"""


def found(spark, texts):
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.licenses for r in sorted(rows, key=lambda r: r.doc_id)]


def test_gnu_notices(spark):
    mixed = GPL2.replace("Foundation;", "Foundation,"), GPL3.replace("software:", "software,")
    assert found(spark, [GPL3, GPL2, *mixed]) == [["GPL-3.0"], ["GPL-2.0"], ["GPL-2.0"], ["GPL-3.0"]]


def test_named_licences(spark):
    texts = {
        "This project is licensed under the MIT License.": ["MIT"],
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "Some words\nThis library is released under the ISC licence.": ["ISC"],
        "The data is free to use and available under CC0 1.0 Universal.": ["CC0-1.0"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "Our code is licensed under the GNU Lesser General Public License v2.1 or later.": ["LGPL-2.1"],
        "It is distributed under the terms of the GNU AGPLv3.": ["AGPL-3.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": ["MPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "# SPDX-License-Identifier: GPL-2.0-only\nimport os": ["GPL-2.0"],
        "/* SPDX-License-Identifier: GPL-3.0-or-later */": ["GPL-3.0"],
        "// SPDX-License-Identifier: (BSD-2-Clause OR LGPL-2.1+)\n\nx": ["BSD", "LGPL-2.1"],
        "Name: thing\nLicense: MIT\nAuthor: someone": ["MIT"],
        "Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
        "This project is not licensed under the MIT License.": [],
        "The results are available in the appendix. They are subject to change.": [],
        GPL2.replace("General", "Lesser General").replace("version 2 ", "version 2.1 "): ["LGPL-2.1"],
    }
    assert dict(zip(texts, found(spark, texts))) == texts


def test_rules(spark):
    texts = {
        1: (APACHE, ["Apache-2.0"]),
        2: (BSD, ["BSD"]),
        3: ("\n\n".join(reversed(BSD.split("\n\n"))), []),
        4: ("Some words\nReleased under the MIT License.\nMore. Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0", "MIT"]),
        5: ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        6: ("We talked about the MIT License. It was released.", []),
        7: ("// SPDX-License-Identifier: MIT", ["MIT"]),
        8: (None, []),
        9: ("", []),
        11: ("Copyright 2020 A. Person. All rights reserved. Licensed under the MIT License.", ["MIT"]),
        12: ("Copyright 2020 A. Person.\nAll rights reserved.\n\n" + BSD, ["BSD"]),
        13: ("Copyright 2020 A. Person. All rights reserved.", ["Proprietary"]),
        10: ("word " * 100_000 + ". Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    }
    rows = [(i, t, "x") for i, (t, _) in texts.items()]
    frame = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, sentences string")
    got = licenses.scan_licenses(frame).collect()
    assert len(got) == 14 and {r.doc_id: r.licenses for r in got} == {i: names for i, (_, names) in texts.items()}
    assert licenses.scan_licenses(frame.limit(0)).count() == 0


def test_rules_use_known_sentences():
    assert {name for _, order in licenses.RULES for name in order} <= licenses.SENTENCES.keys()
