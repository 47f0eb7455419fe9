"""Licence notices in texts, by Dice coefficient over word bigrams.

A text is normalised to lower-case words. Wherever it has a bigram of a licence template, the
stretch that starts there is compared with the template: twice the bigrams they share over
all bigrams of both. A stretch can only reach the least similarity if its length is within
fixed bounds of the template's, and all others are pruned unseen.

Licences of one family share most of their words. Where stretches overlap, the one with the
most shared over differing bigrams is the notice, so a longer text that tells siblings apart
wins over a sentence that they have in common. In a short notice a single word may be the
licence's name, so short templates must match whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

LEAST_SIMILARITY = 0.8
#: Templates of up to so many bigrams must match whole.
SHORT_BIGRAMS = 5

#: Names by which a sentence such as "Licensed under the ..." states a licence, by SPDX identifier.
NAMES = {
    "0BSD": ["BSD Zero Clause License"], "AFL-3.0": ["Academic Free License version 3.0"],
    "Apache-1.1": ["Apache Software License, Version 1.1"], "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "Artistic-1.0": ["Artistic License 1.0"], "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"], "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"], "CDDL-1.0": ["Common Development and Distribution License, version 1.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0"], "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "EUPL-1.1": ["European Union Public Licence, version 1.1"], "EUPL-1.2": ["European Union Public Licence, version 1.2"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"], "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "ISC": ["ISC License"], "MIT": ["MIT License", "MIT Licence", "Expat License", "X11 License"], "MIT-0": ["MIT No Attribution License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"], "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "ODbL-1.0": ["Open Database License, version 1.0"], "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "Unlicense": ["Unlicense", "Unlicense License"], "Zlib": ["zlib License"],
    # Names without a version.
    "Apache": ["Apache License", "Apache Software License"], "BSD": ["BSD License"], "MPL": ["Mozilla Public License", "MPL"],
    "EPL": ["Eclipse Public License", "EPL"], "GPL": ["GNU General Public License", "GNU GPL", "GPL"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL"], "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL"],
}
#: The GNU licences for programs: identifier, name and version.
GNU = [
    ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]
#: The Creative Commons licences: short and long name, and versions with what follows them.
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
           "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
COMMONS_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

#: Identifiers in use that don't end in a version.
SINGLE = {"0BSD", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "Unlicense", "Zlib"}
#: What precedes a licence's name where a text states it.
STATEMENTS = ["Licensed under the", "Released under the", "terms of the", "available under the"]
#: Headings of complete licences, with their dates.
HEADINGS = {
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "GPL-1.0": "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
}

BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. ")
MIT_TERMS = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so")
ISC_TERMS = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
AS_IS = "THE SOFTWARE IS PROVIDED \"AS IS\""

#: Longer notices and grants of permission.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [MIT_TERMS, MIT_TERMS + ", subject to the following conditions: The above copyright notice and this permission notice shall be "
            "included in all copies or substantial portions of the Software."],
    "MIT-0": [f"{MIT_TERMS}. {AS_IS}, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED"],
    "ISC": [f"{ISC_TERMS}, provided that the above copyright notice and this permission notice appear in all copies."],
    "0BSD": [f"{ISC_TERMS}. {AS_IS} AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"],
    # The first sentence alone is the same in both.
    "BSD-2-Clause OR BSD-3-Clause": [BSD_TERMS.partition(":")[0]],
    "BSD-2-Clause": [BSD_TERMS + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""],
    "BSD-3-Clause": [BSD_TERMS + "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
             "arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial "
             "applications, and to alter it and redistribute it freely, subject to the following restrictions"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["Licensed under CC0 1.0.", "Released under CC0 1.0 Universal.", "This work is licensed under a Creative Commons CC0 1.0 Universal License.",
                "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
}


def _templates() -> dict[str, list[str]]:
    found = {licence: list(notices) for licence, notices in NOTICES.items()}
    add = lambda licence, *notices: found.setdefault(licence, []).extend(notices)
    for licence, names in NAMES.items():
        add(licence, *(f"{statement} {name}." for name in names for statement in STATEMENTS))
    for licence, heading in HEADINGS.items():
        add(licence, heading)
    for licence, name, version in GNU:
        full, short = f"GNU {name} Public License", licence.partition("-")[0]
        names = [f"{full}, version {version}", f"{short} v{version}", f"{short}v{version}", f"{short} version {version}", f"GNU {short} v{version}",
                 f"GNU {short}v{version}", f"GNU {short} version {version}"]
        add(licence, f"This work is licensed under the {full}, version {version}.", *(f"{statement} {name}." for name in names for statement in STATEMENTS))
        for thing in ("program", "library"):
            add(licence, f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the {full} as published "
                         f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
    for short, name in COMMONS.items():
        for version, scope in COMMONS_VERSIONS.items():
            add(f"CC-{short}-{version}", f"Licensed under CC {short} {version}.", f"This work is licensed under a Creative Commons {name} {version} {scope} License.")
            if version < "4" and "ND" in short:
                add(f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {name.replace('Derivatives', 'Derivs')} {version} {scope} License.")
    for licence in found:
        if licence[-1].isdigit() or licence in SINGLE:
            add(licence, f"SPDX-License-Identifier: {licence}")
    return found


#: Notices by which texts state their licence, by SPDX identifier.
TEMPLATES = _templates()

#: Makes a space of every ASCII character that is not a letter or digit.
PLAIN = bytes(b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256))


def normalised_words(text: bytes) -> list[bytes]:
    return text.lower().translate(PLAIN).split()


class LicenceScanner:
    """Finds the stretches of a text that are at least ``least`` like one of ``templates``; short ones must be equal."""

    def __init__(self, templates: Mapping[str, list[str]] = TEMPLATES, least: float = LEAST_SIMILARITY):
        self.least, self.templates, self.starts = least, [], {}
        for licence, notices in templates.items():
            for notice in notices:
                words = normalised_words(notice.encode())
                bigrams = Counter(zip(words, words[1:]))
                size = sum(bigrams.values())
                least = 1.0 if size <= SHORT_BIGRAMS else self.least
                for bigram in bigrams:
                    self.starts.setdefault(bigram, []).append(len(self.templates))
                self.templates.append((licence, bigrams, size, size * least / (2 - least), size * (2 - least) / least))

    def best_from(self, bigrams: list[tuple], start: int, template: int) -> tuple[float, int]:
        """The highest similarity of a stretch from bigram ``start``, and its length in bigrams."""
        _, own, size, shortest, longest = self.templates[template]
        left, shared, best = own.copy(), 0, (0.0, 0)
        for n, bigram in enumerate(bigrams[start:start + int(longest)], 1):
            if left[bigram] > 0:
                left[bigram] -= 1
                shared += 1
                if n >= shortest:
                    best = max(best, (2 * shared / (size + n), n))
            elif n - shared > longest - shortest:
                break
        return best

    def scan(self, text: bytes | None) -> list[tuple[str, float, int, int]]:
        """``(licence, similarity, first word, words)`` of stretches that don't overlap, in order.

        Of those that do, the one with the most shared over differing bigrams wins.
        """
        words = normalised_words(text or b"")
        bigrams = list(zip(words, words[1:]))
        present: Counter[int] = Counter()  # a stretch can't share more of a template than the whole text does
        for bigram in self.starts.keys() & set(bigrams):
            for template in self.starts[bigram]:
                present[template] += self.templates[template][1][bigram]
        likely = {template for template, shared in present.items() if shared >= self.templates[template][3]}
        found = []
        for at in [i for i, b in enumerate(bigrams) if b in self.starts] if likely else []:
            for template in likely.intersection(self.starts[bigrams[at]]):
                similarity, n = self.best_from(bigrams, at, template)
                if similarity >= self.least:
                    licence, _, size, *_ = self.templates[template]
                    found.append((-(1.5 * similarity - 1) * (size + n), -similarity, -n, at, licence))
        taken: list[tuple[int, int, str, float]] = []
        used: set[int] = set()
        for _, similarity, n, at, licence in sorted(found):
            if used.isdisjoint(place := range(at, at - n + 1)):
                used.update(place)
                taken.append((at, 1 - n, licence, -similarity))
        return [(licence, similarity, at, n) for at, n, licence, similarity in sorted(taken)]


def scan_licences(docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``doc_id, notices`` for each row of ``docs``: the licence notices in its whole ``text``, in order.

    A notice has ``licence, similarity, first_word, n_words``. Texts without one, and null texts,
    have an empty list. Repeated rows get equal results; other columns are ignored.
    """
    scanner = LicenceScanner(templates, least)
    notice = pa.list_(pa.struct([("licence", pa.string()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("licence", "similarity", "first_word", "n_words"), n)) for n in scanner.scan(t)]
                     for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, notice)], ["doc_id", "notices"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        each, f"doc_id {id_type}, notices array<struct<licence: string, similarity: double, first_word: long, n_words: long>>")
