"""Find licence notices in documents with ordered signature rules.

A text is reduced to its words, so punctuation and line breaks inside a notice
don't matter.  Each licence below gives three rules: its identifier after
"SPDX-License-Identifier", a grant ("licensed under ..."), and its bare name.
Names without a version have rules of a lower priority.
A rule's regex runs only on texts that hold its keyword.  Where detections
overlap, one that lies inside another of the same or a higher priority goes.
The phrases are basic rules that always stay.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from .batches import map_batches, texts_of

# SPDX identifier | keyword | regex over lower-case words joined by single spaces
LICENSES = """
0BSD | 0bsd | 0bsd|bsd zero clause licen[cs]e
AFL-3.0 | academic free | academic free licen[cs]e(?: version| v)? 3(?: 0)?
AGPL-3.0 | affero | (?:gnu )?affero general public licen[cs]e(?: version| v)? 3(?: 0)?
AGPL-3.0 | agpl | agpl(?: v?3(?: 0)?)?
Apache-1.1 | apache | apache(?: software)? licen[cs]e(?: version| v)? 1 1
Apache-2.0 | apache | apache(?: software)?(?: licen[cs]e)?(?: version| v)? 2(?: 0)?
APSL-2.0 | apple public | apple public source licen[cs]e(?:(?: version| v)? 2(?: 0)?)?
Artistic-1.0 | artistic | artistic licen[cs]e(?: version| v)? 1(?: 0)?
Artistic-2.0 | artistic | artistic licen[cs]e(?: version| v)? 2(?: 0)?
BlueOak-1.0.0 | blue oak | blue oak model licen[cs]e(?: 1 0 0)?
BSD-2-Clause | bsd | (?:simplified |freebsd )bsd licen[cs]e|bsd 2 clause(?: licen[cs]e)?|2 clause bsd(?: licen[cs]e)?
BSD-3-Clause | bsd | (?:new |modified |revised )bsd licen[cs]e|bsd 3 clause(?: licen[cs]e)?|3 clause bsd(?: licen[cs]e)?
BSD-4-Clause | bsd | original bsd licen[cs]e|bsd 4 clause(?: licen[cs]e)?|4 clause bsd(?: licen[cs]e)?
BSL-1.0 | boost | boost software licen[cs]e(?:(?: version| v)? 1(?: 0)?)?
BUSL-1.1 | business source | business source licen[cs]e(?:(?: version| v)? 1 1)?
CC0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
CC0-1.0 | creative commons zero | creative commons zero(?: v?1 0)?(?: universal)?
CDDL-1.0 | cddl | cddl(?:(?: version| v)? 1(?: 0)?)?
CDDL-1.0 | common development | common development and distribution licen[cs]e(?:(?: version| v)? 1(?: 0)?)?
CECILL-2.1 | cecill | cecill(?: free software)?(?: licen[cs]e)?(?:(?: version| v)? 2(?: 1)?)?
CPAL-1.0 | common public attribution | common public attribution licen[cs]e(?:(?: version| v)? 1(?: 0)?)?
CPL-1.0 | common public licen | common public licen[cs]e(?:(?: version| v)? 1(?: 0)?)?
ECL-2.0 | educational community | educational community licen[cs]e(?:(?: version| v)? 2(?: 0)?)?
EPL-1.0 | eclipse public | eclipse public licen[cs]e(?: version| v)? 1(?: 0)?
EPL-2.0 | eclipse public | eclipse public licen[cs]e(?: version| v)? 2(?: 0)?
EUPL-1.2 | eupl | eupl(?:(?: version| v)? 1 2)?
EUPL-1.2 | european union public | european union public licen[cs]e(?:(?: version| v)? 1 2)?
GFDL-1.3 | free documentation | (?:gnu )?free documentation licen[cs]e(?:(?: version| v)? 1(?: [123])?)?
GPL-1.0 | general public | (?:gnu )?general public licen[cs]e(?: version| v)? 1(?: 0)?
GPL-2.0 | general public | (?:gnu )?general public licen[cs]e(?: version| v)? 2(?: 0)?
GPL-2.0 | gpl | (?:gnu )?gpl(?: version)? ?v?2(?: 0)?
GPL-3.0 | general public | (?:gnu )?general public licen[cs]e(?: version| v)? 3(?: 0)?
GPL-3.0 | gpl | (?:gnu )?gpl(?: version)? ?v?3(?: 0)?
ISC | isc | isc licen[cs]e
LGPL-2.1 | lesser general | (?:gnu )?lesser general public licen[cs]e(?: version| v)? 2(?: 1)?
LGPL-2.1 | lgpl | (?:gnu )?lgpl(?: version)? ?v?2(?: 1)?
LGPL-3.0 | lesser general | (?:gnu )?lesser general public licen[cs]e(?: version| v)? 3(?: 0)?
LGPL-3.0 | lgpl | (?:gnu )?lgpl(?: version)? ?v?3(?: 0)?
LPPL-1.3c | latex project | latex project public licen[cs]e(?:(?: version| v)? 1 3c?)?
MIT | mit | mit licen[cs]e|mit x11 licen[cs]e|expat licen[cs]e
MIT-0 | mit | mit no attribution(?: licen[cs]e)?
MPL-1.1 | mozilla | mozilla public licen[cs]e(?: version| v)? 1 1
MPL-2.0 | mozilla | mozilla public licen[cs]e(?: version| v)? 2(?: 0)?
MS-PL | microsoft | microsoft public licen[cs]e
MS-RL | microsoft | microsoft reciprocal licen[cs]e
NCSA | ncsa | (?:university of illinois )?ncsa(?: open source)? licen[cs]e
ODbL-1.0 | open database | open (?:data commons open )?database licen[cs]e(?: 1 0)?
ODC-By-1.0 | open data commons | open data commons attribution licen[cs]e(?: 1 0)?
OFL-1.1 | open font | (?:sil )?open font licen[cs]e(?:(?: version| v)? 1 1)?
OpenRAIL | openrail | (?:bigscience |creativeml )?openrail(?: m)?(?: licen[cs]e)?
OpenSSL | openssl | openssl licen[cs]e
OSL-3.0 | open software licen | open software licen[cs]e(?:(?: version| v)? 3(?: 0)?)?
PDDL-1.0 | public domain dedication | (?:open data commons )?public domain dedication and licen[cs]e
PHP-3.01 | php | php licen[cs]e(?:(?: version| v)? 3(?: 01)?)?
PostgreSQL | postgresql | postgresql licen[cs]e
PSF-2.0 | python software | python software foundation licen[cs]e(?:(?: version| v)? 2)?
SSPL-1.0 | server side public | server side public licen[cs]e(?:(?: version| v)? 1)?
Unlicense | unlicense | (?:the )?unlicense
UPL-1.0 | universal permissive | universal permissive licen[cs]e(?:(?: version| v)? 1(?: 0)?)?
W3C | w3c | w3c software(?: notice and)?(?: document)? licen[cs]e
WTFPL | what the | do what the \\w+ you want to public licen[cs]e
X11 | x11 | x11 licen[cs]e
Zlib | zlib | zlib(?: libpng)? licen[cs]e
ZPL-2.1 | zope | zope public licen[cs]e(?:(?: version| v)? 2(?: 1)?)?
"""

# label | keyword | regex: licences named without a version or variant; any detection above that contains one replaces it
FAMILIES = """
afl | academic free | academic free licen[cs]e
agpl | affero | (?:gnu )?affero general public licen[cs]e
apache | apache | apache(?: software)? licen[cs]e
artistic | artistic | artistic licen[cs]e
bsd | bsd | bsd(?: style)? licen[cs]e
creative-commons | creative commons | creative commons(?: public)? licen[cs]e
epl | eclipse public | eclipse public licen[cs]e
gpl | general public | (?:gnu )?general public licen[cs]e
gpl | gpl | (?:gnu )?gpl
lgpl | lesser general | (?:gnu )?lesser general public licen[cs]e
lgpl | lgpl | (?:gnu )?lgpl
mpl | mozilla | mozilla public licen[cs]e
"""

# The terms of Creative Commons licences, as in their identifiers and as words.
CC_TERMS = {
    "by": "attribution", "by nc": "attribution non ?commercial", "by sa": "attribution share ?alike",
    "by nd": "attribution no ?deriv(?:ative)?s", "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s",
}
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")

# label | keyword | regex | priority: notices that name no licence above
NOTICES = """
copyright | copyright | copyright(?: c)? (?:19|20)\\d\\d(?: (?:19|20)\\d\\d)? | 1
public-domain | public domain | (?:released |dedicated )?(?:in|in to|into|to) the public domain | 2
no-derivatives | derivative | no derivative works(?: are)? (?:allowed|permitted) | 1
non-commercial | commercial | (?:for )?non ?commercial use only|commercial use is (?:prohibited|not (?:allowed|permitted)) | 2
no-training | training | may not be used (?:for|to) (?:the )?(?:train(?:ing)?|development) .{0,40}?models? | 2
proprietary | confidential | proprietary and confidential|confidential and proprietary | 2
no-copying | reproduc | no part of this \\w+ may be reproduced | 2
"""

# Basic rules: label and phrase.  Their detections are never suppressed.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

GRANT = (
    r"(?:licen[cs]ed|released|distributed|published|available|provided)(?: to you)? under"
    r"(?: the)?(?: terms of)?(?: the)? (?:{name})"
)

# Bytes of a UTF-8 text that belong to words keep their lower-case form; all others separate words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int
    score: float
    basic: bool = False


def _rule(label: str, keyword: str, regex: str, priority: int, score: float, basic: bool = False) -> Rule:
    bounded = rf"(?<= )(?:{regex})(?= )".encode()
    return Rule(label, keyword.encode(), re.compile(bounded), priority, score, basic)


def _named_rules(label: str, keyword: str, name: str, priority: int = 2) -> list[Rule]:
    """Rules for a grant under a licence and for its name alone; those without a version have priority 1."""
    grant = GRANT.format(name=name)
    return [_rule(label, keyword, grant, 3 if priority > 1 else 1, 0.95), _rule(label, keyword, name, priority, 0.7)]


def _creative_commons_rules() -> list[Rule]:
    """Rules for all terms of Creative Commons licences, in each version and without one."""
    rules = []
    for short, long in CC_TERMS.items():
        label = f"cc {short}".replace(" ", "-")
        rules += _named_rules(label, f"cc {short}", f"cc {short}", 1)
        rules += _named_rules(label, "creative commons", f"creative commons {long}", 1)
        for version in CC_VERSIONS:
            full = f"{label}-{version.replace(' ', '.')}"
            kind = "(?: (?:international|unported|generic))?"
            rules.append(_rule(full, "spdx", f"spdx licen[cs]e identifier cc {short} {version}", 4, 1.0))
            rules += _named_rules(full, f"cc {short}", f"cc {short} {version}{kind}")
            rules += _named_rules(full, "creative commons", f"creative commons {long}(?: licen[cs]e)?(?: version| v)? {version}{kind}")
    return rules


def license_rules() -> list[Rule]:
    """All rules, the highest priority first."""
    rules = [_rule(label, phrase, phrase, 0, 0.5, basic=True) for label, phrase in PHRASES.items()]
    for line in LICENSES.strip().splitlines():
        label, keyword, name = line.split(" | ", 2)
        identifier = " ".join(re.findall("[a-z0-9]+", label.lower()))
        label = label.lower()
        rules.append(_rule(label, "spdx", f"spdx licen[cs]e identifier {identifier}", 4, 1.0))
        rules += _named_rules(label, keyword, name)
    rules += _creative_commons_rules()
    for line in FAMILIES.strip().splitlines():
        rules += _named_rules(*line.split(" | "), 1)
    for line in NOTICES.strip().splitlines():
        label, keyword, regex, priority = line.split(" | ")
        rules.append(_rule(label, keyword, regex, int(priority), 0.4))
    return sorted(rules, key=lambda rule: -rule.priority)


def spaced_words(text: str) -> bytes:
    """The lower-case words of a text, each with one space before it, and a final space."""
    return b" ".join([b"", *text.encode("utf-8", "replace").translate(WORD_BYTES).split(), b""])


class Scanner:
    """The compiled rules, grouped by keyword so that each keyword is looked up once per text."""

    def __init__(self, rules: list[Rule]):
        self.by_keyword: dict[bytes, list[Rule]] = {}
        for rule in rules:
            self.by_keyword.setdefault(rule.keyword, []).append(rule)

    def find(self, words: bytes) -> list[dict]:
        """Detections in ``spaced_words`` form: label, first word, word after the last, score, basic."""
        found = []
        for keyword, rules in self.by_keyword.items():
            if keyword in words:
                for rule in rules:
                    for match in rule.pattern.finditer(words):
                        found.append((rule, match.start(), match.end()))
        kept, reach = [], dict.fromkeys(range(5), 0)
        position = spaces = 0
        # Whatever contains a detection precedes it in this order, so the
        # furthest end so far, by priority, tells whether one does.
        for rule, start, end in sorted(found, key=lambda f: (f[1], -f[2], -f[0].priority, f[0].label)):
            if not rule.basic:
                if any(reach[p] >= end for p in range(rule.priority, 5)):
                    continue
                reach[rule.priority] = end
            spaces += words.count(b" ", position, start)
            position = start
            kept.append({
                "label": rule.label,
                "first_word": spaces - 1,
                "end_word": spaces + words.count(b" ", start, end),
                "score": rule.score,
                "basic": rule.basic,
            })
        return kept


@cache
def scanner() -> Scanner:
    return Scanner(license_rules())


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, detections`` for each row of ``documents`` (``doc_id, text``).

    Words are runs of digits, ASCII letters and all characters beyond ASCII; a
    null text has none.  Detections are structs of ``label, first_word,
    end_word, score, basic`` with word positions from 0, in text order.  Rows
    with the same ``doc_id`` are scanned one by one; other columns are ignored.
    """

    def build(batch):
        words = [spaced_words(text) for text in texts_of(batch)]
        return {
            "doc_id": batch.column("doc_id"),
            "n_words": [max(0, w.count(b" ") - 1) for w in words],
            "detections": [scanner().find(w) for w in words],
        }

    return map_batches(
        documents.select("doc_id", "text"),
        build,
        "doc_id long, n_words long, detections array<struct<label: string, first_word: long, "
        "end_word: long, score: double, basic: boolean>>",
    )
