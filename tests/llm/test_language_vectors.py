"""Held-out accuracy on made-up languages, and texts without a language."""

from __future__ import annotations

import random

import numpy as np

from turnscribe.llm.language_vectors import CLASSES, LetterSpace, in_learned_language, learn_languages, predict_languages

SYLLABLES = {"aa": ["ka", "lu", "mi", "tor"], "bb": ["sch", "ein", "ung", "ber"], "cc": ["ção", "ñe", "lla", "ez"]}


def invented(lang: str, pick: random.Random, words: int) -> str:
    return " ".join("".join(pick.choice(SYLLABLES[lang]) for _ in range(pick.randint(1, 4))) for _ in range(words))


def test_held_out_texts(spark):
    pick = random.Random(2)
    rows = [(i, invented(lang, pick, 12), lang) for i, lang in enumerate([*SYLLABLES] * 60)]
    model = learn_languages(spark.createDataFrame(rows[:90], "doc_id long, text string, lang string"))
    got = predict_languages(spark.createDataFrame(rows[90:], "doc_id long, text string, lang string"), model, ["lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows(odd_documents, no_documents):
    found = predict_languages(odd_documents, learn_languages(odd_documents), ["doc_id", "text"]).collect()
    assert len(found) == odd_documents.count()
    for r in found:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
    kept = in_learned_language(odd_documents)
    assert kept.columns == odd_documents.columns and {1, 2} <= {r.doc_id for r in kept.collect()}
    assert kept.where("text IS NULL").count() == 0
    assert in_learned_language(no_documents).count() == 0
    assert {r.lang_pred for r in predict_languages(odd_documents, learn_languages(no_documents), []).collect()} == {"und"}


# Sentences made up for the test.
LEARNED = {
    "ru": [
        "Сегодня утром мы пошли на рынок, чтобы купить свежие овощи и хлеб, а потом вернулись домой и приготовили обед для всей семьи.",
        "Учитель рассказал детям о большой реке, которая течет через весь город и впадает в море далеко на севере страны.",
        "Поезд отправляется через десять минут, поэтому нам нужно поторопиться, если мы хотим успеть на него и приехать до вечера.",
    ],
    "zh": [
        "今天早上我们去市场买了新鲜的蔬菜和面包，然后回家为全家人做了午饭，大家都很高兴。",
        "老师给孩子们讲了一条大河的故事，这条河流过整个城市，在很远的北方流入大海。",
        "火车十分钟后就要开了，所以如果我们想在晚上之前到达，就必须快一点走。",
    ],
}
NEW = {
    "ru": "Вечером дети играли во дворе, а родители сидели на скамейке и говорили о работе, о погоде и о том, куда поехать летом.",
    "zh": "晚上孩子们在院子里玩，父母坐在长椅上谈工作、谈天气，也谈夏天全家人要去哪里，大家都说想去看大海。",
    "el": "Το βράδυ τα παιδιά έπαιζαν στην αυλή και οι γονείς κάθονταν στο παγκάκι και μιλούσαν για τη δουλειά και τον καιρό.",
    "ar": "في المساء كان الأطفال يلعبون في الفناء وكان الآباء يجلسون على المقعد ويتحدثون عن العمل وعن الطقس وعن السفر في الصيف.",
    "he": "בערב הילדים שיחקו בחצר וההורים ישבו על הספסל ודיברו על העבודה, על מזג האוויר ועל המקום שאליו ייסעו בקיץ.",
    "ko": "저녁에 아이들은 마당에서 놀고 부모님은 벤치에 앉아 일과 날씨와 여름에 온 가족이 어디로 갈지에 대해 이야기했습니다.",
}


def test_scripts_are_told_apart(spark):
    for lang, texts in LEARNED.items():
        rows = [(text, lang) for text in texts] + [(3 * text, None) for text in NEW.values()]
        kept = in_learned_language(spark.createDataFrame(rows, "text string, lang string")).collect()
        assert {r.text for r in kept} == {*texts, 3 * NEW[lang]}


def test_short_texts_are_judged_like_long_ones(spark):
    """English sentences made up for the test, and Greek ones of any length among them."""
    english = ["the children played in the yard while their parents sat on the bench and talked", "the train leaves in ten minutes so we have to hurry",
               "the teacher told them about the river that runs through the town", "we went to the market and bought bread for the whole family"]
    greek = [NEW["el"][:n] for n in (12, 30, 60, 117)]
    rows = [(text, "en") for text in english] + [(text, None) for text in [*greek, "the bread", "on the bench"]]
    kept = {r.text for r in in_learned_language(spark.createDataFrame(rows, "text string, lang string")).collect()}
    assert kept == {*english, "the bread", "on the bench"}


def test_languages_that_differ_in_accents_only(spark):
    """Every word occurs in both made-up languages, with an acute accent in one and a grave one in the other."""
    pick = random.Random(9)

    def text(accented: str) -> str:
        return " ".join("".join(pick.choice("bdklmnt") + pick.choice(accented) for _ in range(pick.randint(1, 3))) for _ in range(15))

    rows = [(text({"acute": "aáié", "grave": "aàiè"}[lang]), lang) for lang in ["acute", "grave"] * 40]
    model = learn_languages(spark.createDataFrame(rows[:40], "text string, lang string"))
    got = predict_languages(spark.createDataFrame(rows[40:], "text string, lang string"), model, ["lang"]).collect()
    assert all(r.lang == r.lang_pred for r in got)


def test_vectors_by_their_definition(spark):
    """Counts and vectors of single trigrams multiplied out letter by letter."""
    space = LetterSpace(dimensions=64)
    pick, signs = np.random.default_rng(space.seed), np.array([-1, 1], dtype=np.int8)
    letters, scripts = (pick.choice(signs, (n, 64)) for n in (CLASSES, space.scripts))
    text = " abca b "
    want = sum(np.roll(letters[a], 2) * np.roll(letters[b], 1) * letters[c] for a, b, c in
               zip(*(["_abcdefghij".index(x if x != " " else "_") for x in text[k:len(text) - 2 + k]] for k in range(3)))) * scripts[0]
    assert (space.bundle(*space.count(text.strip())) == want).all()
    rows = [("abc", "x"), ("abd", "y")]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"), dimensions=64)
    vectors = {lang: space.bundle(*space.count(text)) for text, lang in rows}
    cosine = vectors["x"] @ vectors["y"] / np.linalg.norm(vectors["x"]) / np.linalg.norm(vectors["y"])
    assert np.allclose(model.prototypes @ model.prototypes.T, [[1, cosine], [cosine, 1]], atol=1e-5)
