"""Find secrets in texts: fixed rules, and a character network over every other candidate."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, staged

#: Kinds of secrets in order: pattern, group whose length counts, least length.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
#: One of them stands in every match of the assign rule, in some case.
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: The same finds as the hex rule, since a run is dropped or kept whole.
HEX_RUNS = re.compile(r"[0-9a-f]{16,}")
#: Kind of the spans that the network adds.
LEARNED = "learned"
#: What may be a secret: a long run of key characters.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
#: What is plainly none: numbers and words, alone or joined, as in dates and paths.
PLAIN = re.compile(r"[-+/_=]*(?:(?:[0-9]+|[A-Z]?[a-z]+|[A-Z]+)(?:[-+/_=]+|$))*")
#: No word of PLAIN has so many consonants in a row.
CONSONANTS = re.compile(r"[b-df-hj-np-tv-xz]{5}", re.IGNORECASE)
#: Characters of context on each side of a candidate.
CONTEXT = 24
#: The network learns from longer findings in parts of this many characters; it judges runs whole.
PART_CHARS = 1000
#: Labelled findings that one task learns from, about.
GROUP_FINDINGS = 1 << 15
#: Part of the true findings kept back for the threshold that it must still find.
RECALL = 0.98
#: Places in one step through the network, which bounds memory.
STEP = 1 << 17


def _matches(text: str, kind: str, pattern: re.Pattern, runs: list[re.Match]) -> Iterable[re.Match]:
    if kind == "hex":
        return (match for run in runs for match in HEX_RUNS.finditer(text, *run.span()))
    if kind == "assign":
        # Ignoring case makes this pattern slow, and most texts hold no keyword.
        lower = text.lower()
        if not any(word in lower for word in KEYWORDS):
            return ()
    return pattern.finditer(text)


def rule_spans(text: str, runs: list[re.Match]) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all matches by the rules, leftmost and without overlap per kind.

    ``runs`` are the matches of CANDIDATE in ``text``. Every long hexadecimal run lies in one of them.
    """
    spans = []
    for order, (kind, pattern, group, least) in enumerate(RULES):
        for match in _matches(text, kind, pattern, runs):
            if match.end(group) - match.start(group) >= least:
                spans.append((match.start(), order, match.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


def harmless(run: str) -> bool:
    return PLAIN.fullmatch(run) is not None and CONSONANTS.search(run) is None


def find_candidates(docs: DataFrame) -> DataFrame:
    """One pass over the texts: row_id, doc_id, base (kind, start, end) and candidates (start, end, window, secret).

    Candidates carry their surroundings and a label: true for assigned values and access keys,
    false for what is plainly harmless, null for all others, which may be either.
    """
    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            base, candidates = [], []
            for text in part["text"]:
                text = text or ""
                runs = list(CANDIDATE.finditer(text))
                spans = rule_spans(text, runs)
                base.append([{"kind": k, "start": s, "end": e} for s, e, k in spans])
                found = []
                for match in runs:
                    over = {k for s, e, k in spans if s < match.end() and e > match.start()}
                    secret = True if over & {"assign", "access"} else None
                    if secret is None and harmless(match[0]) and not (over and re.search("[a-f]", match[0])):
                        secret = False
                    found.append({"start": match.start(), "end": match.end(), "secret": secret,
                                  "before": text[max(0, match.start() - CONTEXT): match.start()],
                                  "value": match[0], "after": text[match.end(): match.end() + CONTEXT]})
                candidates.append(found)
            yield pd.DataFrame({"row_id": part["row_id"], "doc_id": part["doc_id"], "base": base, "candidates": candidates})

    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text")
    return staged(rows.mapInPandas(
        scan, "row_id long, doc_id long, base array<struct<kind:string,start:int,end:int>>, "
              "candidates array<struct<start:int,end:int,secret:boolean,before:string,value:string,after:string>>"), "candidates")


@dataclass
class Detector:
    """Character embedding, one convolution, the largest answer at any place, and a logistic output."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    shift: float = 0.0
    slope: float = 1.0
    level: float = 0.0
    threshold: float = 1.0

    WIDTH = 5
    KINDS = 2 * 96 + 1

    @classmethod
    def codes(cls, windows: list[tuple[str, str, str]]) -> np.ndarray:
        """Character codes, a row per candidate; context has codes of its own and 0 fills up."""
        chars = np.frombuffer("".join(map("".join, windows)).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        chars = np.where((chars >= 32) & (chars < 127), chars - 31, 96).astype(np.uint8)
        # Where each row's value starts and ends, and where its context ends.
        start, end, full = np.cumsum([list(map(len, w)) for w in windows], axis=1, dtype=np.uint32).T[:, :, None]
        place = np.arange(full.max() + cls.WIDTH - 1, dtype=np.uint32)
        codes = np.zeros((len(windows), len(place)), dtype=np.uint8)
        codes[place < full] = chars
        codes[(place >= start) & (place < end)] += 96
        return codes

    def forward(self, codes: np.ndarray):
        """Per row the characters at each filter's strongest place, its answer there, and the raw output.

        Long rows pass a slice of places at a time. The strongest of all slices counts, so slices change nothing.
        """
        wide = codes.shape[1] - self.WIDTH + 1
        top = np.full((len(codes), len(self.bias)), -np.inf)
        chosen = np.zeros((*top.shape, self.WIDTH), dtype=codes.dtype)
        step = max(1, STEP // len(codes))
        for at in range(0, wide, step):
            places = np.lib.stride_tricks.sliding_window_view(codes[:, at: at + step + self.WIDTH - 1], self.WIDTH, axis=1)
            answers = np.take(self.embed, places, axis=0).reshape(*places.shape[:2], -1) @ self.filters + self.bias
            answers[places[..., 0] == 0] = -1e9
            best = answers.argmax(axis=1)
            found = np.take_along_axis(answers, best[:, None], 1)[:, 0]
            better = found > top
            top[better] = found[better]
            chosen[better] = places[np.arange(len(codes))[:, None], best][better]
        top = np.maximum(top, 0)
        return chosen, top, top @ self.out + self.shift

    def strengths(self, windows: list[tuple[str, str, str]]) -> np.ndarray:
        """The raw output of each candidate, a few at a time by length."""
        result = np.zeros(len(windows))
        order = sorted(range(len(windows)), key=lambda i: len(windows[i][1]))
        while order:
            some = max(1, STEP // (len(windows[order[-1]][1]) + 2 * CONTEXT + self.WIDTH))
            now, order = order[-some:], order[:-some]
            result[now] = self.forward(self.codes([windows[i] for i in now]))[2]
        return result

    def probability(self, windows: list[tuple[str, str, str]]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.strengths(windows) + self.level, -60, 60)))


def new_detector(seed: int = 3, size: int = 8, filters: int = 24) -> Detector:
    draw = np.random.default_rng(seed)
    net = Detector(*(draw.normal(0, spread, shape).astype(np.float32) for spread, shape in (
        (0.3, (Detector.KINDS, size)), (0.2, (size * Detector.WIDTH, filters)), (0, filters), (0.3, filters))))
    net.embed[0] = 0
    return net


def study(net: Detector, windows: list[tuple[str, str, str]], secret: np.ndarray, share: float, passes: int, seed: int = 3) -> None:
    """Improve ``net`` by labelled findings. Both classes weigh the same when ``share`` of the findings are secrets."""
    draw, learn, step = np.random.default_rng(seed), np.arange(len(windows)), 0
    weight = np.where(secret == 1, 0.5 / share, 0.5 / (1 - share))
    moments = {name: [0.0, 0.0] for name in ("embed", "filters", "bias", "out", "shift")}
    for _ in range(passes):
        draw.shuffle(learn)
        for at in range(0, len(learn), 64):
            some, step = learn[at: at + 64], step + 1
            chosen, top, raw = net.forward(net.codes([windows[i] for i in some]))
            error = (1 / (1 + np.exp(-np.clip(raw, -60, 60))) - secret[some]) * weight[some] / len(some)
            back = error[:, None] * net.out * (top > 0)
            inputs = np.take(net.embed, chosen, axis=0).reshape(*top.shape, -1)
            pulls = (back[:, :, None] * net.filters.T).reshape(chosen.size, -1)
            embed = np.column_stack([np.bincount(chosen.ravel(), pull, len(net.embed)) for pull in pulls.T])
            embed[0] = 0
            slopes = {"embed": embed, "filters": np.einsum("nf,nfi->if", back, inputs), "bias": back.sum(0),
                      "out": error @ top, "shift": error.sum()}
            for name, slope in slopes.items():
                m = moments[name]
                m[0], m[1] = 0.9 * m[0] + 0.1 * slope, 0.99 * m[1] + 0.01 * slope ** 2
                change = 0.01 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8)
                setattr(net, name, (getattr(net, name) - change).astype(np.float32))


def settle_threshold(net: Detector, raw: np.ndarray, secret: np.ndarray, times: np.ndarray) -> None:
    """Calibrate ``net`` on outputs that findings kept back had so many ``times``.

    The threshold becomes the highest that still finds RECALL of the secrets.
    """
    _calibrate(net, raw, secret, times)
    sure = 1 / (1 + np.exp(-np.clip(net.slope * raw + net.level, -60, 60)))[secret == 1]
    order = np.argsort(sure)
    below = np.cumsum(times[secret == 1][order])
    net.threshold = float(sure[order][np.searchsorted(below, int((1 - RECALL) * below[-1]), side="right")])


def _calibrate(net: Detector, raw: np.ndarray, secret: np.ndarray, times: np.ndarray) -> None:
    """Fit slope and level of a logistic curve from raw outputs to labels, with a small ridge."""
    centre = np.average(raw, weights=times)
    spread = np.sqrt(np.average((raw - centre) ** 2, weights=times)) + 1e-9
    inputs, w = np.column_stack([(raw - centre) / spread, np.ones(len(raw))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ w, -60, 60)))
        w += np.linalg.solve((inputs * (times * p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2),
                             inputs.T @ (times * (secret - p)) - 0.1 * w)
    net.slope, net.level = float(w[0] / spread), float(w[1] - w[0] * centre / spread)


def train_detector(windows: list[tuple[str, str, str]], secret: np.ndarray, seed: int = 3, rounds: int = 12) -> Detector | None:
    """Learn from a few labelled findings, of which a quarter is kept back; None without some of both classes."""
    held = np.random.default_rng(seed).random(len(windows)) < 0.25
    if any(np.sum(secret[part] == value) < 2 for part in (held, ~held) for value in (0, 1)):
        return None
    net = new_detector(seed)
    study(net, [windows[i] for i in np.flatnonzero(~held)], secret[~held], secret[~held].mean(), rounds, seed)
    settle_threshold(net, net.strengths([windows[i] for i in np.flatnonzero(held)]), secret[held], np.ones(held.sum()))
    return net


def labelled_findings(found: DataFrame) -> DataFrame:
    """All candidates in ``found`` that the rules label, long ones in parts: kind, held (kept back from learning) and the window."""
    parts = F.regexp_extract_all("value", F.lit(f".{{1,{PART_CHARS}}}"), F.lit(0))
    first, last = F.col("part") == 0, F.col("part") == F.col("parts") - 1
    return (found.select("row_id", F.explode("candidates").alias("c")).select("row_id", "c.*").where("secret IS NOT NULL")
            .withColumn("kind", F.when(F.col("secret"), "secret").when(F.col("value").rlike("[0-9]"), "digits").otherwise("words"))
            .withColumn("held", F.pmod(F.xxhash64("before", "value", "after"), F.lit(4)) == 0)
            .select("row_id", "start", "kind", "held", "before", "after", F.size(parts).alias("parts"), F.posexplode(parts).alias("part", "value"))
            .select("row_id", "start", "part", "kind", "held", F.when(first, F.col("before")).otherwise("").alias("before"), "value",
                    F.when(last, F.col("after")).otherwise("").alias("after")))


def shown(findings: pd.DataFrame) -> tuple[list[tuple[str, str, str]], np.ndarray]:
    """Windows and labels of findings, in an order that reruns repeat.

    Every other secret is shown without its keyword and in the surroundings of a harmless run, so that keys
    are known by their own look too.
    """
    findings = findings.sort_values(["place", "row_id", "start", "part"])
    secret = (findings["kind"] == "secret").to_numpy()
    windows = list(zip(findings["before"], findings["value"], findings["after"]))
    plain = [windows[i] for i in np.flatnonzero(~secret)]
    for n in np.flatnonzero(secret)[::2] if plain else ():
        before, _, after = plain[n % len(plain)]
        windows[n] = (before, RULES[0][1].sub(r"\2", windows[n][1]), after)
    return windows, secret.astype(float)


def learn_detector(found: DataFrame, group_findings: int = GROUP_FINDINGS) -> Detector | None:
    """Train on all findings in ``found`` (candidates) that the rules label; None without some of both classes.

    Findings are dealt into groups, and each group trains a network in a task of its own. Their mean is
    where the groups of the next round start; every round has about eight times as many. Rare kinds are repeated until each
    has a quarter of the size of the largest. The findings kept back, a quarter of all, set the threshold.
    """
    labelled = labelled_findings(found)
    counted = labelled.groupBy("held", "kind").count().collect()
    for held in (False, True):
        secrets = sum(r["count"] for r in counted if r.held == held and r.kind == "secret")
        if min(secrets, sum(r["count"] for r in counted if r.held == held) - secrets) < 2:
            return None
    sizes = {r.kind: r["count"] for r in counted if not r.held}
    times = {kind: max(1, max(sizes.values()) // (4 * size)) for kind, size in sizes.items()}
    total = sum(size * times[kind] for kind, size in sizes.items())
    share, passes = sizes["secret"] * times["secret"] / total, min(12, max(1, GROUP_FINDINGS // total))

    def dealt(findings: DataFrame, groups: int) -> DataFrame:
        place = F.pmod(F.xxhash64("row_id", "start", "part", "copy"), F.lit(1 << 40))
        return findings.withColumn("place", place).withColumn("group", F.pmod("place", F.lit(groups)))

    net, groups = new_detector(), -(-total // group_findings)
    repeats = F.create_map(*[F.lit(x) for pair in times.items() for x in pair])[F.col("kind")]
    learned = dealt(labelled.where(~F.col("held")).withColumn("copy", F.explode(F.sequence(F.lit(1), repeats))), groups)
    edges = sorted({0, 1, groups} | {groups // 8 ** n for n in range(1, groups.bit_length())})
    for first, end in zip(edges, edges[1:]):
        net = _mean_network(net, learned.where(F.col("group").between(first, end - 1)), share, passes)

    def outputs(findings: pd.DataFrame) -> pd.DataFrame:
        windows, secret = shown(findings)
        raw = np.floor(np.clip(net.strengths(windows), -500, 500) * 100).astype(int)
        return pd.DataFrame({"secret": secret, "raw": raw}).value_counts().rename("times").reset_index()

    kept = labelled.where("held").withColumn("copy", F.lit(1))
    rows = (dealt(kept, -(-sum(r["count"] for r in counted if r.held) // group_findings)).groupBy("group")
            .applyInPandas(outputs, "secret double, raw long, times long")
            .groupBy("secret", "raw").agg(F.sum("times").alias("times")).sort("secret", "raw").collect())
    secret, raw, often = np.array(rows, dtype=float).T
    settle_threshold(net, raw / 100, secret, often)
    return net


def _mean_network(start: Detector, findings: DataFrame, share: float, passes: int) -> Detector:
    """The mean of the networks that the groups of ``findings`` make of ``start``, by their sizes."""
    names = ("embed", "filters", "bias", "out", "shift")

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        net = replace(start)
        study(net, *shown(group), share, passes)
        return pd.DataFrame({"size": [len(group)], "values": [np.concatenate([np.ravel(getattr(net, name)) for name in names])]})

    values = (findings.groupBy("group").applyInPandas(learn, "size long, values array<double>")
              .select("size", F.posexplode("values").alias("at", "value"))
              .groupBy("at").agg((F.sum(F.col("size") * F.col("value")) / F.sum("size")).alias("value")).sort("at").collect())
    if not values:
        return start
    shapes = [np.shape(getattr(start, name)) for name in names]
    cuts = np.cumsum([int(np.prod(shape)) for shape in shapes])[:-1]
    mean = np.split(np.array([r.value for r in values], dtype=np.float32), cuts)
    return replace(start, **{name: part.reshape(shape) for name, part, shape in zip(names, mean, shapes)})


def scan_secrets(docs: DataFrame, detector: Detector | None = None) -> DataFrame:
    """All spans of secrets per input row: doc_id, base and spans, lists of (start, rank, end, kind) in order.

    ``base`` holds the matches of the rules. ``spans`` adds each candidate apart from them to which
    the network gives at least its threshold. Without a ``detector`` one is trained on the
    findings of these documents that the rules label. Offsets count characters, ends
    are exclusive. A null text counts as empty. Other columns are ignored.
    """
    found = find_candidates(docs)
    detector = detector or learn_detector(found)

    def judge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            sure = detector.probability(list(zip(part["before"], part["value"], part["after"]))) if len(part) else np.array([])
            yield part.loc[sure >= detector.threshold, ["row_id", "start", "end"]]

    ranks = F.create_map(*[x for n, rule in enumerate(RULES) for x in (F.lit(rule[0]), F.lit(n))])
    base = F.array_sort(F.transform("base", lambda s: F.struct(
        s["start"].alias("start"), ranks[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    rows = found.select("row_id", "doc_id", base.alias("base"))
    if detector is None:
        return rows.select("doc_id", "base", F.col("base").alias("spans"))
    apart = F.filter("candidates", lambda c: ~F.exists("base", lambda s: (s["start"] < c["end"]) & (s["end"] > c["start"])))
    added = (found.select("row_id", F.explode(apart).alias("c")).select("row_id", "c.*").drop("secret")
             .mapInPandas(judge, "row_id long, start int, end int")
             .groupBy("row_id").agg(F.collect_list(F.struct(
                 "start", F.lit(len(RULES)).alias("rank"), "end", F.lit(LEARNED).alias("kind"))).alias("added")))
    return rows.join(added, "row_id", "left").select("doc_id", "base", F.when(F.col("added").isNull(), F.col("base"))
                                                     .otherwise(F.array_sort(F.concat("base", "added"))).alias("spans"))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per input row doc_id, counts by rule, a checksum of the rules' spans and all spans as kind:start:end."""
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(docs).select("doc_id", *[count(rule[0]) for rule in RULES],
                                     F.sha2(line("base"), 256).alias("base_sha256"), line("spans").alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_digests(documents(spark, data_dir))
