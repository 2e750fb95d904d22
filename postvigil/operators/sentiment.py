"""Lexicon-based sentiment scoring using the VADER rules (Hutto and Gilbert, ICWSM 2014), computed row by row.

The lexicon is embedded in the query as a hash table, so scoring needs no join and no shuffle. The functions take a
DataFrame with a ``text`` column and pass its other columns through.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postvigil.functions.columns import let, zero_if_null
from postvigil.functions.labels import sentiment_label
from postvigil.operators.sizing import collect_small, build_constant_map

# Published weights for all-caps words, boosters one to three words back, negation and contrast.
ALL_CAPS_INCREMENT = 0.733
BOOSTER_DECAY = [1.0, 0.95, 0.9]
NEGATION_SCALAR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5

# Published punctuation emphasis, and the constant that normalizes a sum of valences to (-1, 1).
PER_EXCLAMATION, MAX_EXCLAMATIONS = 0.292, 4
PER_QUESTION, MANY_QUESTIONS = 0.18, 0.96
NORMALIZATION_ALPHA = 15

# Published multipliers for a "never" one to three words back that is followed by "so" or "this".
NEVER_SO_MULTIPLIERS = [1.0, 1.5, 1.25]

_SOLID = r"\P{IsWhite_Space}"
_EDGE = r"[^\p{IsWhite_Space}\p{Punct}]"
# A whitespace-delimited token without leading or trailing punctuation, at least two characters long.
_WORD_PATTERN = f"{_EDGE}{_SOLID}*{_EDGE}"

Lookup = Callable[[Column], Column]


def word_valences(
    texts: DataFrame, lexicon: DataFrame, phrases: DataFrame | None = None
) -> DataFrame:
    """Return one row per sentiment word: passthrough columns, ``pos``, ``word`` and its ``valence`` in context."""
    rules = _SentimentRules(lexicon, phrases)

    def score_words(words: Column) -> Column:
        def to_record(valence: Column, pos: Column) -> Column:
            fields = (
                pos.alias("pos"),
                words[pos].alias("word"),
                valence.alias("valence"),
            )
            return F.when(valence.isNotNull(), F.struct(*fields))

        return F.array_compact(F.transform(rules.valences(words), to_record))

    return texts.select(
        *_carried(texts), F.inline(let(rules.words("text"), score_words))
    )


def score_sentiment(
    texts: DataFrame, lexicon: DataFrame, phrases: DataFrame | None = None
) -> DataFrame:
    """Return one row per post: passthrough columns, ``neg``, ``neu``, ``pos``, ``compound`` and ``sentiment``.

    Passing ``phrases`` (``phrase``, ``kind``, ``weight``) enables the full rules. Tokens that the lexicon lists with
    punctuation, such as emoticons, keep it. Idioms are matched left to right, longest first and without overlap, then
    dampers are matched in the remaining words. An idiom assigns its valence to its first word, a damper such as "kind
    of" acts as a booster at its second word, and their other words are neutral. "Least" negates except in "at
    least" and "very least", and "never" intensifies instead of negating when followed by "so" or "this".
    """
    rules = _SentimentRules(lexicon, phrases)

    def add_valence(acc: Column, valence: Column) -> Column:
        return _sums(
            acc["net"] + valence,
            acc["good"] + F.when(valence > 0, valence + 1).otherwise(0.0),
            acc["bad"] + F.when(valence < 0, 1 - valence).otherwise(0.0),
            acc["plain"] - 1,
        )

    def sum_valences(words: Column) -> Column:
        nonzero_valences = F.array_remove(rules.valences(words, neutral=0.0), 0.0)
        zero = F.lit(0.0)
        return F.aggregate(
            nonzero_valences, _sums(zero, zero, zero, F.size(words)), add_valence
        )

    # The optimizer doesn't inline a generator into downstream expressions, so each text is evaluated once.
    totals = F.struct(
        let(rules.words("text"), sum_valences).alias("_sums"),
        _emphasis(F.col("text")).alias("_emphasis"),
    )
    sums = texts.select(*_carried(texts), F.inline_outer(F.array(totals)))
    (net, positive, negative), emphasis = (
        F.round(f"_sums.{name}", 9) for name in ("net", "good", "bad")
    ), F.col("_emphasis")
    components = {
        "neg": F.when(negative > positive, negative + emphasis).otherwise(negative),
        "neu": F.col("_sums.plain"),
        "pos": F.when(positive > negative, positive + emphasis).otherwise(positive),
    }
    total = components["pos"] + components["neg"] + components["neu"]
    raw_score = net + F.signum(net) * emphasis
    scores = sums.select(
        *_carried(texts),
        *(
            zero_if_null(F.try_divide(component, total)).alias(name)
            for name, component in components.items()
        ),
        F.round(
            raw_score / F.sqrt(raw_score * raw_score + NORMALIZATION_ALPHA), 4
        ).alias("compound"),
    )
    return scores.withColumn("sentiment", sentiment_label(F.col("compound")))


def _carried(texts: DataFrame) -> list[str]:
    return [column for column in texts.columns if column != "text"]


def _sums(
    net: Column, positive: Column, negative: Column, neutral_count: Column
) -> Column:
    return F.struct(
        net.alias("net"),
        positive.alias("good"),
        negative.alias("bad"),
        neutral_count.alias("plain"),
    )


class _SentimentRules:
    """Tokenization and valence rules backed by the lexicon and, for the full rules, the phrase table."""

    def __init__(self, lexicon: DataFrame, phrases: DataFrame | None):
        self._entry_of = build_constant_map(
            lexicon, "token", ["kind", "weight"], "The lexicon"
        ).get
        self._full = phrases is not None
        if self._full:
            phrase_keys, self._phrase_of = build_constant_map(
                phrases, "phrase", ["kind", "weight"], "The list of phrases"
            )
            phrase_words = [
                phrase.split(" ") for phrase in phrase_keys if " " in phrase
            ]
            self._first_words, self._second_words = (
                {words[n] for words in phrase_words} for n in (0, 1)
            )

    def words(self, text_col: str) -> Column:
        """Tokenize ``text_col`` into words, preserving case."""
        if not self._full:
            return F.regexp_extract_all(text_col, F.lit(_WORD_PATTERN), 0)

        def strip_punctuation(token: Column) -> Column:
            # Most tokens have no leading or trailing punctuation, so they skip both the lookup and the stripping.
            keep_as_is = (
                token.rlike(r"^\P{Punct}.*\P{Punct}$")
                | self._entry_of(F.lower(token)).isNotNull()
            )
            return F.when(keep_as_is, token).otherwise(
                F.regexp_extract(token, _WORD_PATTERN, 0)
            )

        tokens = F.regexp_extract_all(text_col, F.lit(f"{_SOLID}{_SOLID}+"), 0)
        return F.array_remove(F.transform(tokens, strip_punctuation), "")

    def valences(self, words: Column, neutral: float | None = None) -> Column:
        """Return the valence in context of each of ``words``, or ``neutral`` for non-sentiment words."""

        def compute_valences(lower_words: Column) -> Column:
            def score_entries(context: Column) -> Column:
                post = _TokenizedPost(
                    words,
                    lower_words,
                    context["entries"],
                    context["but"],
                    context["mixed_case"],
                    self._full,
                )
                return F.transform(
                    post.entries,
                    lambda entry, pos: F.when(
                        entry["kind"] == "valence",
                        post.valence_at(pos, entry["weight"]),
                    ).otherwise(neutral),
                )

            return let(
                F.struct(
                    self._entries(lower_words).alias("entries"),
                    (F.array_position(lower_words, "but") - 1).alias("but"),
                    F.exists(words, lambda word: ~_is_all_caps(word)).alias(
                        "mixed_case"
                    ),
                ),
                score_entries,
            )

        return let(F.transform(words, lambda word: F.lower(word)), compute_valences)

    def _entries(self, lower_words: Column) -> Column:
        """Look up each word's lexicon entry, overriding it for words inside a matched idiom or damper."""
        word_entries = F.transform(lower_words, lambda word: self._entry_of(word))
        if not self._full:
            return word_entries

        def may_start_phrase(pos: Column) -> Column:
            return F.get(lower_words, pos).isin(self._first_words) & F.get(
                lower_words, pos + 1
            ).isin(self._second_words)

        def apply_overrides(overrides: Column) -> Column:
            merged = F.transform(
                lower_words,
                lambda word, pos: F.coalesce(overrides[pos], self._entry_of(word)),
            )
            return F.when(F.size(overrides) > 0, merged).otherwise(word_entries)

        # Concatenating words and looking them up costs far more than this prefilter, which few positions pass.
        starts = F.filter(F.sequence(F.lit(0), F.size(lower_words)), may_start_phrase)
        return let(
            _match_phrases(lower_words, starts, self._phrase_of), apply_overrides
        )


@dataclass
class _TokenizedPost:
    """A post's original and lowercased words, their lexicon entries, and the index of its first "but" or -1."""

    words: Column
    lower: Column
    entries: Column
    but: Column
    mixed_case: Column
    full_rules: bool

    def valence_at(self, pos: Column, weight: Column) -> Column:
        """Return the valence of the word at ``pos``, adjusted for all caps, the three preceding words and contrast."""
        gaps = F.lit(list(range(len(BOOSTER_DECAY))))
        base_valence = _boost_valence(weight, self._shout(pos))
        valence = F.aggregate(
            gaps,
            base_valence,
            lambda acc, gap: self._after_word(acc, pos - 1 - gap, gap),
        )
        if self.full_rules:
            is_least = (F.get(self.lower, pos - 1) == "least") & F.get(
                self.entries, pos - 1
            ).isNull()
            is_set_phrase = (
                F.get(self.lower, pos - 2).isin("at", "very").eqNullSafe(True)
            )
            valence *= F.when(is_least & ~is_set_phrase, NEGATION_SCALAR).otherwise(1.0)
        return valence * F.when(pos < self.but, BEFORE_BUT).when(
            self.but.between(0, pos - 1), AFTER_BUT
        ).otherwise(1.0)

    def _after_word(self, valence: Column, pos: Column, gap: Column) -> Column:
        """Adjust ``valence`` for the preceding word at ``pos``, with ``gap`` words in between."""
        entry = F.get(self.entries, pos)
        word = F.get(self.lower, pos)
        kind = entry["kind"]
        boost = (entry["weight"] + self._shout(pos)) * F.lit(BOOSTER_DECAY)[gap]
        negated = valence * NEGATION_SCALAR
        result = F.when(
            entry.isNull(), F.when(word.contains("n't"), negated).otherwise(valence)
        )
        result = result.when(kind == "booster", _boost_valence(valence, boost)).when(
            kind != "negator", valence
        )
        if self.full_rules:
            is_never_so = (word == "never") & F.arrays_overlap(
                F.slice(self.lower, pos + 2, gap), F.lit(["so", "this"])
            )
            result = result.when(
                is_never_so, valence * F.lit(NEVER_SO_MULTIPLIERS)[gap]
            )
        return result.otherwise(negated)

    def _shout(self, pos: Column) -> Column:
        word = self.words[pos]
        # Nearly every word starts with a lowercase letter, so the range check short-circuits the regex.
        is_emphasized = ~word.between("a", "zz") & self.mixed_case & _is_all_caps(word)
        return F.when(is_emphasized, ALL_CAPS_INCREMENT).otherwise(0.0)


def _match_phrases(
    lower_words: Column, starts: Column, lookup_phrase: Lookup
) -> Column:
    """Match non-overlapping idioms and dampers at ``starts``, and map their word positions to override entries."""

    def find_candidates(pos: Column) -> Column:
        def lookup_ngram(size: int) -> Column:
            entry = lookup_phrase(
                F.array_join(F.slice(lower_words, pos + 1, size), " ")
            )
            end_pos = pos + (size - 1)
            candidate = entry.withField("places", F.sequence(pos, end_pos))
            return F.when(
                (end_pos < F.size(lower_words)) & entry.isNotNull(), candidate
            )

        return F.array(lookup_ngram(3), lookup_ngram(2))

    def add_if_disjoint(overrides: Column, phrase: Column) -> Column:
        def build_entry(_: Column, index: Column) -> Column:
            kind = F.when((phrase["kind"] == "idiom") & (index == 0), "valence")
            kind = kind.when(
                (phrase["kind"] == "damper") & (index == 1), "booster"
            ).otherwise("phrase")
            return F.struct(kind.alias("kind"), phrase["weight"].alias("weight"))

        positions = phrase["places"]
        merged = F.map_concat(
            overrides, F.map_from_arrays(positions, F.transform(positions, build_entry))
        )
        return F.when(
            F.arrays_overlap(F.map_keys(overrides), positions), overrides
        ).otherwise(merged)

    def resolve_overlaps(candidates: Column) -> Column:
        idioms_first = (
            F.filter(candidates, lambda phrase: phrase["kind"] == kind)
            for kind in ("idiom", "damper")
        )
        empty_map = F.create_map().cast("map<int,struct<kind:string,weight:double>>")
        return F.aggregate(F.concat(*idioms_first), empty_map, add_if_disjoint)

    return let(
        F.array_compact(F.flatten(F.transform(starts, find_candidates))),
        resolve_overlaps,
    )


def _is_all_caps(word: Column) -> Column:
    return word.rlike(r"^(?=\P{Ll}*+$).*\p{Lu}")


def _boost_valence(valence: Column, amount: Column) -> Column:
    return valence + F.when(valence < 0, -1.0).otherwise(1.0) * amount


def _emphasis(text: Column) -> Column:
    def count_char(char: str) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))

    question_weights = [0.0, 0.0, 2 * PER_QUESTION, 3 * PER_QUESTION, MANY_QUESTIONS]
    question_emphasis = F.lit(question_weights)[
        F.least(count_char("?"), F.lit(len(question_weights) - 1))
    ]
    return (
        F.least(count_char("!"), F.lit(MAX_EXCLAMATIONS)) * PER_EXCLAMATION
        + question_emphasis
    )
