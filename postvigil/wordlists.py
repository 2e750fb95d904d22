"""Word lists that configure the jobs, with defaults for deployments that don't provide their own."""

from __future__ import annotations

from dataclasses import dataclass

WordList = tuple[str, ...]


@dataclass(frozen=True)
class WatchTerms:
    """Lowercase terms by category. Order matters: it breaks ties and determines the order of terms in reports."""

    keyword: WordList = ()
    high: WordList = ()
    moderate: WordList = ()
    generic: WordList = ()


@dataclass(frozen=True)
class StopWords:
    """Lowercase stop words for text cleaning and for term weighting."""

    cleaning: WordList = ()
    weighting: WordList = ()


DEFAULT_WATCH_TERMS = WatchTerms(
    # Relevance keywords: a post that contains any of these is eligible for collection.
    keyword=(
        "depressed",
        "depression",
        "anxiety",
        "anxious",
        "overwhelmed",
        "suicidal",
        "suicide",
        "self-harm",
        "addiction",
        "substance abuse",
        "mental health",
        "therapy",
        "panic attack",
        "bipolar",
        "ptsd",
    ),
    # Crisis terms: any match classifies a post as high-risk.
    high=(
        "kill myself",
        "end my life",
        "suicide",
        "suicidal",
        "don't want to live",
        "don't want to be alive",
        "want to die",
        "better off dead",
        "end it all",
        "no reason to live",
        "can't take it anymore",
        "going to end it",
        "plan to kill",
        "hurt myself",
        "self harm",
        "cutting myself",
        "overdose",
    ),
    # Distress terms: any match classifies a post as a moderate concern.
    moderate=(
        "need help",
        "struggling",
        "lost",
        "hopeless",
        "worthless",
        "depressed",
        "depression",
        "anxiety",
        "anxious",
        "panic attack",
        "overwhelmed",
        "therapy",
        "medication",
        "therapist",
        "psychiatrist",
        "counseling",
        "mental health",
        "worried",
        "stress",
        "desperate",
    ),
    # Common words that can be mistaken for place names and are excluded from the map.
    generic=("here", "there", "home", "house", "room", "bathroom"),
)

# The communities collected when none are requested.
DEFAULT_COMMUNITIES = (
    "depression",
    "anxiety",
    "mentalhealth",
    "SuicideWatch",
    "addiction",
    "bipolar",
    "ptsd",
    "BPD",
    "schizophrenia",
)

# Spark's English list is used when there is no stop word table. For text cleaning, these modal verbs are removed
# from the list and the fragments left by splitting contractions are added.
STOP_WORD_EXCEPTIONS = ("cannot", "could", "ought", "would")
CONTRACTION_FRAGMENTS = (
    "d",
    "ll",
    "m",
    "o",
    "re",
    "ve",
    "y",
    "ain",
    "aren",
    "couldn",
    "didn",
    "doesn",
    "hadn",
    "hasn",
    "haven",
    "isn",
    "ma",
    "mightn",
    "mustn",
    "needn",
    "shan",
    "shouldn",
    "wasn",
    "weren",
    "won",
    "wouldn",
)

# VADER's published intensifiers, dampeners and negators. They supplement a lexicon that only contains valences.
BOOSTER_INCREMENT = 0.293
INTENSIFIERS = (
    "absolutely",
    "amazingly",
    "awfully",
    "completely",
    "considerably",
    "decidedly",
    "deeply",
    "effing",
    "enormously",
    "entirely",
    "especially",
    "exceptionally",
    "extremely",
    "fabulously",
    "flipping",
    "flippin",
    "fricking",
    "frickin",
    "frigging",
    "friggin",
    "fully",
    "fucking",
    "greatly",
    "hella",
    "highly",
    "hugely",
    "incredibly",
    "intensely",
    "majorly",
    "more",
    "most",
    "particularly",
    "purely",
    "quite",
    "really",
    "remarkably",
    "so",
    "substantially",
    "thoroughly",
    "totally",
    "tremendously",
    "uber",
    "unbelievably",
    "unusually",
    "utterly",
    "very",
)
DAMPENERS = (
    "almost",
    "barely",
    "hardly",
    "kinda",
    "kindof",
    "kind-of",
    "less",
    "little",
    "marginally",
    "occasionally",
    "partly",
    "scarcely",
    "slightly",
    "somewhat",
    "sorta",
    "sortof",
    "sort-of",
)
NEGATORS = (
    "aint",
    "arent",
    "cannot",
    "cant",
    "couldnt",
    "darent",
    "didnt",
    "doesnt",
    "dont",
    "hadnt",
    "hasnt",
    "havent",
    "isnt",
    "mightnt",
    "mustnt",
    "neither",
    "neednt",
    "never",
    "none",
    "nope",
    "nor",
    "not",
    "nothing",
    "nowhere",
    "oughtnt",
    "shant",
    "shouldnt",
    "uhuh",
    "uh-uh",
    "wasnt",
    "werent",
    "without",
    "wont",
    "wouldnt",
    "rarely",
    "seldom",
    "despite",
)

# VADER's published idioms with their valences, and its two-word dampeners.
IDIOMS = {
    "the shit": 3.0,
    "the bomb": 3.0,
    "bad ass": 1.5,
    "yeah right": -2.0,
    "cut the mustard": 2.0,
    "kiss of death": -1.5,
    "hand to mouth": -2.0,
}
DAMPENER_PHRASES = ("just enough", "kind of", "sort of")
