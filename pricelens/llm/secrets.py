"""Find credentials in documents by rules and by learned formats.

The rules find values after words like "password", access keys and long
hexadecimal strings.  Their values, labelled by the rule, show how credentials of
each kind are written.  From a sample of them, a grammar is inferred: the tree of
their prefixes, in which states that continue alike are merged, becomes a
probabilistic automaton.  All other credential-like strings are then scored
by how likely each automaton is to write them.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from .batches import map_batches, stored, texts_of

KINDS = ("assign", "access", "hex")
# A value after a word that announces one; the letters of the words in either case.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?((?-i:[A-Za-z0-9+/_.=-]+))""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# Strings that may be a credential although no rule names them: long, with a digit and a letter.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")

SAMPLE = 500  # labelled credentials of each kind that a grammar is inferred from
ALPHA = 0.05  # how sure a difference between two states must be to keep them apart
FOREIGN = 1e-4  # probability of a character that a state has never continued with
QUANTILE = 0.02  # share of the labelled credentials that may score below the threshold


def find_base(text: str) -> list[tuple[str, int, int, str]]:
    """The rules' detections: kind, start, end and the credential itself."""
    found = [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]


class Automaton:
    """A probabilistic automaton inferred from strings by state merging.

    States are numbered as in the prefix tree.  ``next[s]`` maps a character to
    a state, ``count[s]`` has how often each character followed, and ``ends[s]``
    how often a string ended there.
    """

    def __init__(self, strings: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[Counter] = [Counter()]
        self.ends = [0]
        for string in strings:
            state = 0
            for char in string:
                self.count[state][char] += 1
                if char not in self.next[state]:
                    self.next[state][char] = len(self.next)
                    self.next.append({})
                    self.count.append(Counter())
                    self.ends.append(0)
                state = self.next[state][char]
            self.ends[state] += 1
        self._merge_states()

    def _total(self, state: int) -> int:
        return self.ends[state] + self.count[state].total()

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states, and the states after them, continue with like frequencies."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self._total(a), self._total(b)
            if not n or not m:
                continue
            bound = (n**-0.5 + m**-0.5) * math.sqrt(0.5 * math.log(2 / ALPHA))
            pairs = [(self.ends[a], self.ends[b])]
            pairs += [(self.count[a][c], self.count[b][c]) for c in self.count[a].keys() | self.count[b].keys()]
            if any(abs(x / n - y / m) > bound for x, y in pairs):
                return False
            todo += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, kept: int, gone: int) -> None:
        """Add the counts of a tree below ``gone`` to the automaton at ``kept``."""
        todo = [(kept, gone)]
        while todo:
            kept, gone = todo.pop()
            self.ends[kept] += self.ends[gone]
            self.count[kept] += self.count[gone]
            for char, state in self.next[gone].items():
                if char in self.next[kept]:
                    todo.append((self.next[kept][char], state))
                else:
                    self.next[kept][char] = state

    def _merge_states(self) -> None:
        settled = [0]
        border = [(0, char) for char in sorted(self.next[0])]
        while border:
            # The state seen most often is decided first.
            border.sort(key=lambda edge: self._total(self.next[edge[0]][edge[1]]))
            source, char = border.pop()
            state = self.next[source][char]
            match = next((s for s in settled if self._alike(s, state)), None)
            if match is None:
                settled.append(state)
            else:
                self.next[source][char] = match
                self._fold(match, state)
            known = set(settled)
            border = [(s, c) for s in settled for c, to in sorted(self.next[s].items()) if to not in known]
        self.probability = {
            s: {c: n / max(1, self._total(s)) for c, n in self.count[s].items()} for s in settled
        }

    def likelihood(self, string: str) -> float:
        """Mean log2 probability of the string's characters, from the start state."""
        state, total = 0, 0.0
        for char in string:
            total += math.log2(self.probability[state].get(char, FOREIGN))
            state = self.next[state].get(char, 0)
        return total / max(1, len(string))


def learn_formats(labelled: DataFrame, sample: int = SAMPLE) -> dict[str, tuple[Automaton, float]]:
    """An automaton and its least likelihood for each kind of ``labelled`` (``kind, value``).

    At most ``sample`` different values of each kind are used, drawn by a hash.
    """
    values = labelled.where("value is not null and value <> ''").distinct()
    formats = {}
    for kind in KINDS:
        drawn = values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(sample)
        strings = [row.value for row in drawn.collect()]
        if len(strings) >= 20:
            automaton = Automaton(strings)
            scores = sorted(map(automaton.likelihood, strings))
            formats[kind] = automaton, scores[int(QUANTILE * len(scores))]
    return formats


def scan_secrets(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``doc_id, found`` for each row of ``documents`` (``doc_id, text``).

    ``found`` has a struct for each credential: ``start, end`` in characters,
    ``kind``, ``basic`` (found by a rule) and ``likelihood`` (mean log2 per
    character, of learned formats only), by start and then by kind.  Learned formats are
    named ``like_`` and a kind; they never overlap a rule's detection.  Without
    ``labelled`` (``kind, value``), the rules' own detections serve as examples;
    with fewer than 20 of a kind, it has no learned format.  A null text has
    no credentials.  Rows that share an id are scanned one by one.
    """

    def build(batch):
        found, candidates = [], []
        for text in texts_of(batch):
            base = find_base(text)
            found.append([dict(zip(("kind", "start", "end", "value"), f)) for f in base])
            others = [(m.start(), m.end(), m[0]) for m in CANDIDATE.finditer(text)]
            taken = sorted((start, end) for _, start, end, _ in base)
            candidates.append([dict(zip(("start", "end", "value"), c)) for c in apart(others, taken)])
        return {"doc_id": batch.column("doc_id"), "base": found, "candidates": candidates}

    scanned = stored(
        map_batches(
            documents.select("doc_id", "text"), build,
            "doc_id long, base array<struct<kind: string, start: long, end: long, value: string>>, "
            "candidates array<struct<start: long, end: long, value: string>>",
        ),
        "secret-candidates",
    )
    formats = learn_formats(labelled or scanned.select(F.inline("base")).select("kind", "value"))

    def score(batch):
        rows = []
        for base, candidates in zip(batch.column("base").to_pylist(), batch.column("candidates").to_pylist()):
            found = [(f["start"], KINDS.index(f["kind"]), f["end"], f["kind"], True, None) for f in base]
            for c in candidates:
                fits = [
                    (likelihood, kind)
                    for kind, (automaton, least) in formats.items()
                    if (likelihood := automaton.likelihood(c["value"])) >= least
                ]
                if fits:
                    likelihood, kind = max(fits)
                    found.append((c["start"], len(KINDS), c["end"], f"like_{kind}", False, likelihood))
            rows.append([
                {"start": start, "end": end, "kind": kind, "basic": basic, "likelihood": likelihood}
                for start, _, end, kind, basic, likelihood in sorted(found, key=lambda f: f[:3])
            ])
        return {"doc_id": batch.column("doc_id"), "found": rows}

    return map_batches(
        scanned, score,
        "doc_id long, found array<struct<start: long, end: long, kind: string, basic: boolean, likelihood: double>>",
    )


def redact_secrets(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with every credential in ``text`` replaced by ``mark``; all rows and columns stay."""
    key = F.xxhash64("doc_id", "text")
    found = scan_secrets(documents.select(key.alias("doc_id"), "text")).where("size(found) > 0")
    # Detections overlap, so each is cut to what lies beyond the ones before it.
    reach = F.struct(F.lit(0).cast("long").alias("reach"), F.array().cast("array<struct<start:long,end:long>>").alias("spans"))
    covered = F.aggregate(
        "found", reach,
        lambda done, f: F.when(f.end <= done.reach, done).otherwise(
            F.struct(
                f.end.alias("reach"),
                F.when(f.start >= done.reach, F.concat(done.spans, F.array(F.struct(f.start, f.end))))
                .otherwise(F.concat(
                    F.slice(done.spans, 1, F.size(done.spans) - 1),
                    F.array(F.struct(F.element_at(done.spans, -1).start.alias("start"), f.end.alias("end"))),
                )).alias("spans"),
            )
        ),
        lambda done: done.spans,
    )
    spans = stored(found.select(F.col("doc_id").alias("key"), covered.alias("spans")).dropDuplicates(["key"]), "secret-spans")
    clean = F.aggregate(
        F.reverse("spans"), F.col("document.text"),
        lambda text, span: F.concat(F.substring(text, F.lit(1), span.start.cast("int")), F.lit(mark),
                                    F.substring(text, (span.end + 1).cast("int"), F.length(text))),
    )
    # The row travels as a struct, so that none of its columns can clash.
    rows = documents.select(key.alias("key"), F.struct(*documents.columns).alias("document"))
    text = F.when(F.col("spans").isNull(), F.col("document.text")).otherwise(clean)
    return (
        rows.join(broadcast_if_small(spans), "key", "left")
        .select(F.col("document").withField("text", text).alias("document")).select("document.*")
    )


def apart(spans: list[tuple], taken: list[tuple[int, int]]) -> list[tuple]:
    """The spans (start, end, ...), in order, that overlap none of ``taken``, in order of start."""
    free, at, reach = [], 0, 0
    for span in spans:
        while at < len(taken) and taken[at][0] < span[1]:
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= span[0]:
            free.append(span)
    return free
