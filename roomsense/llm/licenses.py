"""Licence recognition by sentences.

Each sentence of a text is normalised and looked up among the sentences that
licence texts and notices consist of. A licence is recognised when the
identifiers found appear in the order that one of its rules asks for; other
sentences may stand between them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.tables import let
from roomsense.sources.tables import read_table

#: Sentences by identifier, as cutting at ENDS and normalised() leave them.
SENTENCES = {
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-may-not-use": "you may not use this file except in compliance with the license",
    "apache-may-not-use-long": "licensed under the apache license version 2 0 the license",
    "apache-copy-at": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "apache-as-is": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "apache-title": "apache license version 2 0",
    "mit-notice": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-title": "the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice-kept": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-no-endorsement": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl3-licensed": "licensed under the gnu general public license version 3",
    "gpl-redistribute": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "gpl3-or-later": "either version 3 of the license or at your option any later version",
    "gpl2-or-later": "either version 2 of the license or at your option any later version",
    "gpl3-redistribute": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-redistribute": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-free-software": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-free-software": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by-nc-notice": "licensed under cc by nc 4 0",
    "cc-by-nc-work": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc-by-notice": "licensed under cc by 4 0",
    "cc-by-work": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-sa-notice": "licensed under cc by sa 4 0",
    "cc-by-sa-work": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "cc0-work": "this work is dedicated to the public domain under cc0 1 0",
}

#: Licences by SPDX name, each with the sequences that show it.
RULES = {
    "Apache-2.0": [["apache-notice"], ["apache-may-not-use-long"], ["apache-may-not-use", "apache-as-is"], ["apache-title", "apache-copy-at"]],
    "MIT": [["mit-notice"], ["mit-licensed"], ["mit-grant", "mit-notice-kept"], ["mit-title", "mit-as-is"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-no-endorsement"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"]],
    "ISC": [["isc-grant"]],
    "GPL-3.0": [["gpl3-notice"], ["gpl3-licensed"], ["gpl-free-software"], ["gpl3-redistribute"], ["gpl-redistribute", "gpl3-or-later"]],
    "GPL-2.0-or-later": [["gpl2-free-software"], ["gpl2-redistribute"], ["gpl-redistribute", "gpl2-or-later"]],
    "MPL-2.0": [["mpl-notice"]],
    "CC-BY-NC-4.0": [["cc-by-nc-notice"], ["cc-by-nc-work"]],
    "CC-BY-4.0": [["cc-by-notice"], ["cc-by-work"]],
    "CC-BY-SA-4.0": [["cc-by-sa-notice"], ["cc-by-sa-work"]],
    "CC0-1.0": [["cc0-work"]],
}
#: A rule that another licence's longer rule contains gives way to it.
GIVES_WAY = {"BSD-2-Clause": "BSD-3-Clause"}
#: Every sentence holds one of these, so other texts need no cutting.
TELLING = "(?i)licen[sc]e|permission|permitted|redistribut|warrant|copyright|public domain"
#: Marks that end a sentence; the full stop of "v. 2.0" does not.
ENDS = r"(?<!\b[vV](?=\.\s{1,9}\d))[.;:!?]+[)\"'”]*(?=\s)"
#: A line without words, maybe with a comment leader.
PARAGRAPHS = r"\n[^\p{L}\p{N}\n]*\n"


def normalised(sentence: Column) -> Column:
    """Words in lower case with single blanks between them; list marks, signs
    and comment leaders go."""
    plain = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " ")
    return F.trim(F.regexp_replace(F.trim(plain), r"^(\d+|[a-z]|\p{L}*copyright c?) (?=redistrib|neither|the above)", ""))


def identifiers(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order, separated by
    blanks. Sentences may end with their line, as notices do, or run over line
    ends, as in wrapped licence texts, and there also over empty lines, or
    begin after one, as below a holder's name. These three readings are given,
    with bars between them."""
    ids = {s: i for i, s in SENTENCES.items()}
    named = F.create_map(*(F.lit(x) for pair in ids.items() for x in pair))

    def found(pattern: str) -> Column:
        known = F.filter(F.transform(F.split(text, pattern), normalised), lambda s: s.isin(*ids))
        return F.array_join(F.transform(known, lambda s: named[s]), " ")

    return F.concat(F.lit(" "), found(rf"{ENDS}|[\r\n]+"), F.lit(" | "), found(ENDS), F.lit(" | "), found(f"{ENDS}|{PARAGRAPHS}"), F.lit(" "))


def matches(found: Column, rule: list[str]) -> Column:
    """Whether a rule's identifiers appear in its order."""
    return found.rlike(r" (?:[^ |]+ )*".join([""] + [re.escape(i) for i in rule]) + " ")


def scan(docs: DataFrame) -> DataFrame:
    """Each document's licences and the sentences that show them. Null and
    empty texts, and texts without known sentences, have empty lists."""
    text = F.when(F.col("text").rlike(TELLING), F.col("text"))

    def named(found: Column) -> Column:
        shown = {
            name: F.coalesce(F.greatest(*(matches(found, r) for r in rules), F.lit(False)), F.lit(False))
            for name, rules in RULES.items()
        }
        for name, stronger in GIVES_WAY.items():
            shown[name] = shown[name] & ~shown[stronger]
        return F.struct(
            F.array_compact(F.array(*(F.when(is_shown, F.lit(name)) for name, is_shown in shown.items()))).alias("licenses"),
            F.array_distinct(F.filter(F.split(F.coalesce(found, F.lit("")), r"[ |]+"), lambda i: i != "")).alias("sentences"),
        )

    return docs.select("doc_id", F.inline(F.array(let(identifiers(text), named))))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return scan(read_table(spark, data_dir, "documents"))
