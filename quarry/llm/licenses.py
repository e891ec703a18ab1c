"""Licence notices, recognised by their sentences.

A text is cut into sentences, and each sentence is looked up, in normal form,
among the known sentences of public licences.  The text then reads as a
sequence of sentence identifiers, in which ordered rules are matched, the
longest first: a licence's full text, its usual notice, or a one-line statement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of public licences by SPDX identifier.
NAMES = {
    "MIT": ["MIT", "Expat"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache 2",
                   "Apache Software License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "ISC": ["ISC"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0", "Creative Commons Zero v1.0 Universal", "CC0 1.0 Universal"],
}
for _kind, _name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    NAMES[f"CC-{_kind}-4.0"] = [f"CC {_kind} 4.0", f"Creative Commons {_name} 4.0", f"Creative Commons {_name} 4.0 International"]

#: Sentences of notices and licence texts, each with its wordings, by identifier.
SENTENCES = {name: [text] for name, text in {
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_obtain": "you may obtain a copy of the license at",
    "apache_basis": "unless required by applicable law or agreed to in writing software distributed under the license "
                    "is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "apache_see": "see the license for the specific language governing permissions and limitations under the license",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction including "
                 "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                 "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                 "the following conditions",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the software",
    "mit_as_is": "the software is provided as is without warranty of any kind express or implied including but not "
                 "limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "bsd_redistribution": "redistribution and use in source and binary forms with or without modification are permitted "
                          "provided that the following conditions are met",
    "bsd_source": "redistributions of source code must retain the above copyright notice this list of conditions and "
                  "the following disclaimer",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and "
                  "the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd_endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                   "or promote products derived from this software without specific prior written permission",
    "isc_grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                 "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "reserved": "all rights reserved",
    "mpl_subject": "this source code form is subject to the terms of the Mozilla Public License, v. 2.0",
}.items()} | {
    "apache_under_the": ['licensed under Apache License, Version 2.0 (the "License")'],
    "apache_url": ["http://www.apache.org/licenses/LICENSE-2.0", "https://www.apache.org/licenses/LICENSE-2.0"],
    "mit_title": ["MIT License", "The MIT License"],
    "gnu_hope": [f"this {what} is distributed in the hope that it will be useful but without any warranty without even the "
                 "implied warranty of merchantability or fitness for a particular purpose"
                 for what in ("program", "library", "software", "file")],
    "gnu_see": [f"see the GNU {kind}General Public License for more details" for kind in ("", "Lesser ", "Affero ")],
}

#: Sentence sequences and the licence each one stands for.
RULES = [
    (("apache_under_the", "apache_compliance", "apache_obtain", "apache_url", "apache_basis",
      "apache_see"), "Apache-2.0"),
    (("apache_under_the",), "Apache-2.0"),
    (("mit_grant", "mit_notice", "mit_as_is"), "MIT"),
    (("mit_title",), "MIT"),
    (("bsd_redistribution", "bsd_source", "bsd_binary", "bsd_endorse"), "BSD-3-Clause"),
    (("bsd_redistribution", "bsd_source", "bsd_binary"), "BSD-2-Clause"),
    (("mpl_subject",), "MPL-2.0"),
    (("isc_grant",), "ISC"),
    (("unlicense",), "Unlicense"),
    (("reserved",), "all-rights-reserved"),
]

for _short, _kind, _version in (("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser ", "2.1"),
                                ("LGPL", "Lesser ", "3.0"), ("AGPL", "Affero ", "3.0")):
    _name, _v = f"GNU {_kind}General Public License", _version.removesuffix(".0")
    _only = [f"{n} {v}" for n in (_name, f"{_name} ({_short})", _short, f"GNU {_short}")
             for v in dict.fromkeys((f"version {_v}", f"version {_version}", f"v{_v}", f"v{_version}", _v, _version))]
    _only += [f"{_short}v{_v}", f"GNU {_short}v{_v}"]
    _change = f"you can redistribute it and/or modify it under the terms of the {_name}"
    _by = "as published by the Free Software Foundation"
    _id = f"{_short}-{_version}"
    NAMES[f"{_id}-only"] = _only + [f"{n} only" for n in _only]
    NAMES[f"{_id}-or-later"] = [f"{n} {later}" for n in _only
                                for later in ("or later", "or any later version", "or (at your option) any later version")]
    SENTENCES[f"{_id}-only notice"] = [f"{_change} version {_v} {_by}", f"{_change} {_by} version {_v} of the License",
                                       f"{_change} {_by} version {_v}"]
    SENTENCES[f"{_id}-or-later notice"] = [f"{_change} {_by} either version {_v} of the License or (at your option) any later version"]
    for _end in ("only", "or-later"):
        RULES += [((f"{_id}-{_end} notice", "gnu_hope", "gnu_see"), f"{_id}-{_end}"), ((f"{_id}-{_end} notice",), f"{_id}-{_end}")]

for _id, _names in NAMES.items():
    SENTENCES[_id] = [f"licensed under {n}{end}" for n in [_id, *_names] for end in ("", " License")]
    SENTENCES[_id] += [f"SPDX-License-Identifier: {n}" for n in {_id, _id.removesuffix("-only")}]
    RULES.append(((_id,), _id))

#: A sentence can end at a mark, a bracket, a dash or a line's end; known sentences may reach over such places.
_BREAK = r"[.,;!?:]+\s+|\s[-\u2013\u2014]+\s|[()\[\]\"\u201c\u201d]|[.,;!?:]*\n"
_GAP = "[ \n]"
#: Wordings that say the same, in normal form.
_REWORDED = [
    (r"(?<=\n)[0-9]+\n", ""),  # item numbers are no sentences
    ("licence", "license"),
    ("neither the name of (?:\\S+ ){1,12}?nor the names of its contributors".replace(" ", _GAP),
     "neither the name of the copyright holder nor the names of its contributors"),
    # each licence of an SPDX expression
    (r" (?:or|and) (?!later)(?<=\nspdx[ \n]license[ \n]identifier[ \n][^\n]{1,80})", "\nspdx license identifier "),
]
#: How a one-line statement begins, before the licence's name; known sentences have "licensed under".
_UNDER = "licensed under "
_OPENING = (r"(?:(?:(?!(?:if|when|whether|unless|not|no) )[^ \n]+ ){1,8}?(?:is|are)[ \n])?"
            + "(?:released|licensed|distributed|published|provided|available|made available) under (?:(?:the|an?) )?"
              "(?:terms (?:and conditions )?of (?:the )?)?".replace(" ", _GAP))


def sentences(text: Column | str) -> Column:
    """Sentences in normal form, each between line ends: lower-case words and numbers, one space between them."""
    text = F.col(text) if isinstance(text, str) else text
    text = F.regexp_replace(F.lower(F.concat(F.lit("\n"), text, F.lit("\n"))), r"(?<=[0-9])\+", " or later")
    text = F.regexp_replace(F.regexp_replace(text, _BREAK, "\n"), r"[^\p{L}\p{N}\n]+", " ")
    text = F.regexp_replace(text, r" ?\n[ \n]*", "\n")
    for pattern, same in _REWORDED:
        text = F.regexp_replace(text, pattern, same)
    return text


def _any_of(known: list[str]) -> str:
    """A pattern for whole sentences, the longest first, sorted by first word so that most places need few trials."""
    rest: dict[str, list[str]] = {}
    for sentence in sorted(known, key=len, reverse=True):
        first, _, more = sentence.partition(" ")
        rest.setdefault(first, []).append(f" {more}".replace(" ", _GAP) if more else "")
    return "(?:" + "|".join(f"{first}(?:{'|'.join(more)})" for first, more in rest.items()) + ")"


def find_licenses(docs: DataFrame, known: dict[str, list[str]] = SENTENCES,
                  rules: list[tuple[tuple[str, ...], str]] = RULES) -> DataFrame:
    """Licences that each whole text states.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``licenses`` (each
    once, in order of appearance), ``matches`` (the sentence sequence of every
    match) and ``n_known``, the number of known sentences.  Null or empty texts
    have none; repeated rows each have their own.
    """
    names = list(known)
    codes = {name: f"s{i:03d}" for i, name in enumerate(names)}
    wordings = [(name, text) for name in names for text in known[name]]
    normal = docs.sparkSession.range(1).select(
        F.transform(F.array(*[F.lit(text) for _, text in wordings]), sentences)).first()[0]
    code_of = {text.strip().replace("\n", " "): codes[name] for (name, _), text in zip(wordings, normal)}
    by_sentence = F.create_map(*[F.lit(x) for pair in code_of.items() for x in pair])
    in_order = sorted(rules, key=lambda r: -len(r[0]))
    rule_names = F.create_map(*[F.lit(x) for parts, name in in_order for x in (" ".join(codes[p] for p in parts), name)])
    pattern = "|".join(" ".join(codes[p] for p in parts) for parts, _ in in_order)
    # an unknown sentence is a dash, which no rule spans
    whole = "|".join(start + _any_of(some) for start, some in (
        (_OPENING, [t.removeprefix(_UNDER) for t in code_of if t.startswith(_UNDER)]),
        ("", [t for t in code_of if not t.startswith(_UNDER)])) if some)
    listed = F.regexp_extract_all(sentences("text"), F.lit(f"({whole})(?=\n)|[^\n]+"), F.lit(1))
    sequence = F.array_join(F.transform(listed, lambda s: F.when(s == "", "-").otherwise(
        by_sentence[F.regexp_replace(F.translate(s, "\n", " "), f"^{_OPENING}", _UNDER)])), " ")
    found = docs.select("doc_id", F.coalesce(sequence, F.lit("")).alias("sequence"))
    found = found.withColumn("matches", F.regexp_extract_all("sequence", F.lit(f"({pattern})"), F.lit(1)))
    return found.select("doc_id", F.array_distinct(F.transform("matches", lambda m: rule_names[m])).alias("licenses"),
                        "matches", F.regexp_count("sequence", F.lit("s")).alias("n_known"))
