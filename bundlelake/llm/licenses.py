"""Licence scans: texts that are, word for word, a known licence or notice."""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"""
_ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# (licence, text): full texts and the notices that stand for a licence.  SPDX identifiers.
KNOWN = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", f"{_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{_ISC_END}"),
    ("0BSD", f"{_GRANT}.\n{_ISC_END}"),
    ("BSD-2-Clause", f"{_BSD_START}\n{_BSD_END}"),
    ("BSD-3-Clause", f"{_BSD_START}\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n{_BSD_END}"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""),
    *[(name, text) for name, title in [
        ("Apache-2.0", "the Apache License, Version 2.0"), ("Apache-2.0", "the Apache License 2.0"), ("MIT", "the MIT License"),
        ("BSD-3-Clause", "the BSD 3-Clause License"), ("BSD-2-Clause", "the BSD 2-Clause License"), ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
        ("GPL-2.0-only", "the GNU General Public License, version 2"), ("GPL-3.0-only", "the GNU General Public License, version 3"),
        ("LGPL-3.0-only", "the GNU Lesser General Public License, version 3"), ("AGPL-3.0-only", "the GNU Affero General Public License, version 3"),
        ("CC-BY-4.0", "CC BY 4.0"), ("CC-BY-SA-4.0", "CC BY-SA 4.0"), ("CC-BY-NC-4.0", "CC BY-NC 4.0"), ("CC0-1.0", "CC0 1.0"),
    ] for text in (f"Licensed under {title}.", f"Released under {title}.", f"This work is licensed under {title}.")],
]
# Title lines that files put above the short licences.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License"],
}
# Licences kept as files in license_texts, with the number of title lines that each begins with.
FULL_TEXTS = {
    "Apache-2.0": 3, "GPL-2.0-only": 2, "GPL-3.0-only": 2, "LGPL-2.1-only": 2, "LGPL-3.0-only": 2,
    "MPL-2.0": 1, "CC0-1.0": 2, "CC-BY-SA-4.0": 1,
}
TERMS_END = "END OF TERMS AND CONDITIONS"  # advice on how to apply the licence follows, which many files leave out
# Spellings that licence texts use alike.
SPELLINGS = {"licence": "license", "sub license": "sublicense", "non infringement": "noninfringement", "non commercial": "noncommercial", "creative commons attribution": "cc by", "http ": "https ", "copyright owner": "copyright holder"}


def canonical(line: Column) -> Column:
    """A line in lower case, without punctuation, in one spelling; empty if it only states who holds the copyright."""
    line = F.lower(line)
    line = F.when(line.rlike(r"^\W*(copyright|©|\(c\))\s*(©|\(c\)|[\d\[{<]|by\b)|^\W*all rights reserved\W*$"), "").otherwise(line)
    line = F.regexp_replace(line, r"[\s\p{Punct}\p{IsPunctuation}]+", " ")
    for one, other in SPELLINGS.items():
        line = F.replace(line, F.lit(one), F.lit(other))
    return F.trim(line)


def digests(text: Column) -> Column:
    """The digest of each canonical line, by position from 1, and of the entire text at position 0."""
    lines = F.transform(F.split(text, "\n"), canonical)

    def of(lines: Column) -> Column:
        whole = F.array_join(F.filter(lines, lambda x: x != ""), " ")
        return F.transform(F.concat(F.array(whole), lines), lambda x: F.when(x != "", F.sha2(x, 256)))

    return F.transform(F.array(lines), of)[0]


def usual_forms(known: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The texts as files have them: with and without title lines, list numbers, and advice after the terms."""
    forms = []
    for name, text in known:
        bodies = {text, re.sub(r"(?m)^\d\. ", "", text), text.replace("and/or distribute", "and distribute")}
        titles = ["", *TITLES.get(name, [])] if "\n" in text else [""]
        forms += [(name, f"{title}\n{body}") for title in titles for body in bodies]
    for name, titles in FULL_TEXTS.items():
        text = (files("bundlelake.llm") / "license_texts" / f"{name}.txt").read_text("utf-8")
        terms, end, _ = text.partition(TERMS_END)
        for body in {text, terms, terms + end}:
            lines = [line for line in body.split("\n") if re.search(r"\w", line)]
            forms += [(name, "\n".join(lines[n:])) for n in range(titles + 1)]
    return forms


def scan_licenses(docs: DataFrame, known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """Documents that are a known licence, or hold a line that is one: (doc_id, license, entire, lines).

    Looks for ``known`` and the licences of ``FULL_TEXTS``, in their usual forms.
    ``entire`` says that the whole document is the licence, whatever title and copyright
    lines it has; ``lines`` lists the lines (from 1) that are one by themselves.  Texts match
    by the digest of their canonical form, so a licence quoted within a line, or with
    words changed, is none.  Null and empty texts match nothing.  Repeated rows
    are one result.  No match gives an empty table."""
    spark = docs.sparkSession
    table = spark.createDataFrame(usual_forms(known), "license string, text string")
    # A few rows for each licence.
    table = F.broadcast(table.select("license", digests(F.col("text"))[0].alias("digest")).distinct())
    units = docs.select("doc_id", F.posexplode(digests(F.col("text"))).alias("line", "digest")).where("digest is not null")
    found = units.join(table, "digest").groupBy("doc_id", "license")
    return found.agg(F.bool_or(F.col("line") == 0).alias("entire"), F.array_sort(F.collect_set(F.when(F.col("line") > 0, F.col("line")))).alias("lines"))
