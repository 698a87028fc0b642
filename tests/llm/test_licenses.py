"""License notices against an exact count of their shingles at every place."""

import random
import re

from strata.llm.licenses import find_licenses

NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
}

GPL_HEADER = """
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES ARE DISCLAIMED."""
THIRD_CLAUSE = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""


def plain(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def expected(text, notices):
    out, w = {}, plain(text)
    for name, notice in notices.items():
        n = plain(notice)
        k = min(5, len(n))
        grams = {tuple(n[i:i + k]) for i in range(len(n) - k + 1)}
        held = {tuple(w[i:i + k]) for i in range(len(w) - k + 1)}
        if len(grams & held) == len(grams):
            out[name] = 1.0
    return out


def test_notices_are_found_wherever_they_stand(documents):
    draw = random.Random(2)
    filler = lambda n: " ".join(draw.choice("the of license under and mit version".split()) for _ in range(n))
    long = " ".join(f"term{i}" for i in range(120))
    notices = NOTICES | {"long": long, "short": "Public domain"}
    rows = [(1, None), (2, ""), (3, "Released under the"), (4, "MIT license the under released")]
    for i in range(60):
        notice = draw.choice(list(notices.values()))
        rows.append((10 + i, filler(draw.randrange(40)) + "\n" + notice.upper() + ".\n" + filler(draw.randrange(40))))
    # A notice that lost a few words near its end still holds most of its shingles.
    rows.append((100, "x " + " ".join(long.split()[:112]) + " y"))
    got = {}
    for r in find_licenses(documents(rows, extra=["layout", "words"]), notices).collect():
        got.setdefault(r["doc_id"], {})[r["license"]] = r["containment"]
    assert 0.9 < got.pop(100)["long"] < 1
    assert got == {i: e for i, t in rows if i != 100 and (e := expected(t, notices))}
    assert find_licenses(documents([])).count() == 0


def test_common_licenses_are_told_apart(documents):
    texts = [(notice, name) for name, notice in NOTICES.items()] + [
        ("This project is licensed under the MIT License.", "MIT"), (MIT, "MIT"), (ISC, "ISC"), (MPL, "MPL-2.0"),
        (BSD.format(""), "BSD-2-Clause"), (BSD.format(THIRD_CLAUSE), "BSD-3-Clause"),
        (GPL_HEADER.format("", 2), "GPL-2.0"), (GPL_HEADER.format("", 3), "GPL-3.0"),
        (GPL_HEADER.format("Lesser ", "2.1"), "LGPL-2.1"), (GPL_HEADER.format("Lesser ", 3), "LGPL-3.0"),
        (GPL_HEADER.format("Affero ", 3), "AGPL-3.0"),
        ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
        ("The license of this text is unknown to the public.", None)]
    found = find_licenses(documents([(i, t) for i, (t, _) in enumerate(texts)])).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [
        (i, name) for i, (_, name) in enumerate(texts) if name]
