"""Seed lexicon used by the grammar before any training."""

from __future__ import annotations

from waxledger.llm.toxicity import grammar

# A term ending in this wildcard matches any word with that prefix.
STEM_WILDCARD = "*"

# English words by class, plus the most common German, French and Spanish function words and reporting verbs.
SEED_WORDS = {
    grammar.ABUSIVE: """
        asshole bastard bitch clown coward creep cretin disgusting dumb dumbass filth fool freak idiot idiots imbecile
        jerk liar loser losers moron morons parasite pathetic scum scumbag stupid trash ugly useless vermin worthless
    """,
    grammar.HARM: "choke drown hurt kill lynch murder punch rape shoot slaughter stab strangle torture",
    grammar.DOOM: "die hanged killed lynched rot shot suffer",
    grammar.INTENT: "'ll deserve deserves going gonna hope must ought shall should wanna want will wish",
    grammar.BOOSTER: "absolute bloody complete damn fucking such total totally utter utterly",
    grammar.FILLER: "a all an being big ein eine just like little old really so un una une very",
    grammar.COPULA: "'re 's are es est is ist look looks seem seems sind sound sounds was were",
    grammar.YOU_ARE: "bist eres êtes seid",
    grammar.TARGET: "dich he her him ihr she them they toi tu tú usted vous you yourself yourselves",
    grammar.OWNER: "dein deine his their votre your",
    grammar.SPEAKER: "i ich je nous we wir yo",
    grammar.THING: "it that there this what which",
    grammar.NEGATION: "'t cannot hardly jamais kein keine neither never nicht no nobody nor not nunca pas",
    grammar.REPORT: """
        accused alleged called calling calls claimed dijo disait posted quoted reported said sagte says screamed
        shouted testified told tweeted wrote yelled
    """,
    grammar.PAUSE: ", : ( ) —",
    grammar.QUOTE: '" “ ” „ « »',
    grammar.CONTRAST: "aber but however mais pero",
}

SEED_CLASSES = {
    word: word_class
    for word_class, words in SEED_WORDS.items()
    for word in words.split()
}

# By default, an abusive word scores below the threshold unless targeted, boosted or repeated. One threat exceeds it.
CLASS_WEIGHTS = {grammar.ABUSIVE: 0.3, grammar.HARM: 1.0, grammar.DOOM: 0.7}

SEED_WEIGHTS = {
    word: CLASS_WEIGHTS[word_class]
    for word, word_class in SEED_CLASSES.items()
    if word_class in CLASS_WEIGHTS
}
