"""Licence recognition on built texts."""

from __future__ import annotations

import pytest

from placestats.llm.licences import find_licences, recognise

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions.
"""

# Notices as their authors publish them, line breaks included.
APACHE = """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0

   Unless required by applicable law or agreed to in writing, software
   distributed under the License is distributed on an "AS IS" BASIS,
   WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
   See the License for the specific language governing permissions and
   limitations under the License.
"""
ASF = """# Licensed to the Apache Software Foundation (ASF) under one or more
# contributor license agreements.  See the NOTICE file distributed with
# this work for additional information regarding copyright ownership.
# The ASF licenses this file to You under the Apache License, Version 2.0
# (the "License"); you may not use this file except in compliance with
# the License.  You may obtain a copy of the License at
#
#    http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""
GPL_3 = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""
GPL_2 = """    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.
"""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD_3 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
CC = "This work is licensed under a Creative Commons Attribution%s 4.0 International License."


@pytest.mark.parametrize("text, licences, sentences", [
    (APACHE, ["Apache-2.0"], 4), (ASF, ["Apache-2.0"], 4), (GPL_3, ["GPL-3.0-or-later"], 2),
    (GPL_2, ["GPL-2.0-or-later"], 2), (MPL, ["MPL-2.0"], 1), (MIT, ["MIT"], 2), (BSD_3, ["BSD-3-Clause"], 4),
    (CC % "", ["CC-BY-4.0"], 1), (CC % "-ShareAlike", ["CC-BY-SA-4.0"], 1), (CC % "-NonCommercial", ["CC-BY-NC-4.0"], 1),
    ("This work is licensed under the GNU\nGeneral Public License, version 2.", ["GPL-2.0-only"], 1),
    ("A heading\nReleased under the MIT License", ["MIT"], 1),
    ("This is not licensed under the MIT License.", [], 0),
])
def test_published_notices(text, licences, sentences):
    found, known, _ = recognise("Some prose.\n\n" + text + "\nMore prose.")
    assert (found, len(known)) == (licences, sentences)


@pytest.mark.parametrize("text, licences", [
    ("Prose.\nReleased under the MIT License.", ["MIT"]),
    ("Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0.", ["Apache-2.0", "CC-BY-NC-4.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
    (BSD, ["BSD-2-Clause"]),
    (BSD + "3. Neither the name of X may be used to endorse or promote products derived from it.", ["BSD-3-Clause"]),
    ("My driving license expired. No licence here.", []),
])
def test_rules(text, licences):
    found, sentences, unknown = recognise(text)
    assert found == licences
    assert unknown == (0 if licences else 2) and bool(sentences) == bool(licences)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x " * 99_999 + "\nReleased under the MIT License.")], "unknown int, text string")
    assert [r.licences for r in find_licences(docs).orderBy("licences").collect()] == [[], [], ["MIT"]]
    assert find_licences(docs.limit(0)).count() == 0
