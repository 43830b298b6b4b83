"""Surrogates for personal data.  All people, numbers and secrets here are made up for the tests."""

import re

from pyspark.sql import functions as F

from bracketeer.llm.surrogates import assign_surrogates, find_entities, poured, replace_entities, surrogate

TEXT = ('Mail Jo.Doe+x@mail.example.org or +1 (269) 555-3296, then 269-555-3296 from 10.2.33.4. Card 4111 1111 1111 1111. '
        'password=f2f5acd241f026fd29 and token = "24be64439e3e49cf". Frau Meier met Mr. John Meier, Dr Ivan and Госпожа Анна Попова. '
        "Version 1.2.3.4.5, year 1999-2000, 12 345 items.")


def test_each_kind_is_found():
    found = [(x["kind"], x["mention"]) for x in find_entities(TEXT)]
    assert found == [
        ("email", "Jo.Doe+x@mail.example.org"), ("phone", "+1 (269) 555-3296"), ("phone", "269-555-3296"), ("ip", "10.2.33.4"),
        ("card", "4111 1111 1111 1111"), ("secret", "f2f5acd241f026fd29"), ("secret", "24be64439e3e49cf"), ("family latin", "Meier"),
        ("male latin", "John"), ("family latin", "Meier"), ("family latin", "Ivan"), ("female cyrillic", "Анна"), ("family cyrillic", "Попова")]


def test_secrets_are_found_however_they_are_written():
    """All keys and passwords are made up for this test."""
    named = {'token="a1b2c3d4e5"': "a1b2c3d4e5", "password = hunter2hunter2, then": "hunter2hunter2", '{"token": "9f8e7d6c"}': "9f8e7d6c",
             "DB_API_KEY=Zx81Zx81Zx": "Zx81Zx81Zx", 'TOKEN = "24be64439e3e49cf"': "24be64439e3e49cf", "apiKey: 'no spaces, please'": "no spaces, please",
             r'"{\"secret\": \"q1w2e3r4\", \"n\": 1}"': "q1w2e3r4", "Password: 'unclosed1": "unclosed1"}
    alone = {"AKIA" + "Q7" * 8: "Q7" * 8, "ghp_" + "a1B2" * 9: "a1B2" * 9, "Authorization: Bearer " + "x9y8" * 5: "x9y8" * 5,
             "token: Bearer " + "x9y8" * 5: "x9y8" * 5, "AWS_KEY_ID=AKIA" + "Q7" * 8: "Q7" * 8, "access_key=AKIA" + "Q7" * 8: "Q7" * 8,
             "-----BEGIN RSA PRIVATE KEY-----\n" + "Mi4/" * 20 + "\n-----END RSA PRIVATE KEY-----": "\n" + "Mi4/" * 20 + "\n"}
    for text, secret in (named | alone).items():
        assert [(x["kind"], x["mention"]) for x in find_entities(f"See {text} here")] == [("secret", secret)], text
    assert not find_entities("The token was lost; a secret is no password. Task-sk-learn, AKIA and ghp_ alone.")


def test_numbers_and_names_in_more_forms():
    """All people and numbers are made up or the standards' own examples."""
    forms = {
        "DE89 3704 0044 0532 0130 00": ["iban"], "GB82WEST12345698765432": ["iban"], "123-45-6789": ["number"], "2001:db8::ff00:42:8329": ["ip6"],
        "+49 30 1234567": ["phone"], "+12695553296": ["phone"], "(030) 1234-5678": ["phone"], "Mr. de la Cruz": ["family latin"],
        "Mrs. O'Brien": ["family latin"], "Mary van der Berg": ["female latin", "family latin"], "John F. Smith": ["male latin", "family latin"],
        "Анна Попова": ["female cyrillic", "family cyrillic"], "phone 5551234567": ["phone"], "5500-0000-0000-0004": ["card"]}
    for form, kinds in forms.items():
        assert [x["kind"] for x in find_entities(f"see {form}, then")] == kinds, form
    for clean in ("4111 1111 1111 1112", "DE88 3704 0044 0532 0130 00", "at 12:30:45", "std::cout", "::1", "order 5551234567", "2+2 is 4", "+3 points",
                  "000-12-3456", "Mary went home", "1234567890123"):
        assert not find_entities(f"see {clean}, then"), clean
    made = surrogate(b"key", "iban", "DE89370400440532013000", 0)
    assert made[:2] == "DE" and int(made[4:] + "1314" + made[2:4]) % 97 == 1
    assert re.fullmatch("DE[0-9]{2} [0-9]{4} [0-9]{4} [0-9]{4} [0-9]{4} [0-9]{2}", poured("DE89 3704 0044 0532 0130 00", made, "iban"))


def test_a_name_keeps_its_surrogate_without_its_title(spark):
    text = "Meier called. Mr. Meier met Mrs. Eva Braun-Lang. MEIER's dog likes Eva; Braun-Lang and Meiers do not. Mail meier@mail.example.org."
    out = replace_entities(spark.createDataFrame([(1, text)], "doc_id long, text string"), b"key").first()
    again = re.fullmatch(r"(\w+) called\. Mr\. \1 met Mrs\. (\w+) ([\w-]+)\. (\w+)'s dog likes \2; \3 and Meiers do not\. Mail \w+@[\w.]+\.example\.", out.text)
    assert again and again[4] == again[1].upper() and not {"Meier", "Eva", "Braun-Lang"} & set(again.groups()), out.text
    assert out.replaced == 8


def test_formats_are_kept(spark):
    docs = spark.createDataFrame([(1, TEXT, "x"), (2, "Again 1-269-555-3296. MRS X, Frau MEIER.", "y"), (3, None, "z"), (4, "", "z"),
                                  (5, "nothing to hide " * 5000, "z"), (None, TEXT, "z")], "doc_id long, text string, changes string")
    rows = {r.doc_id: r for r in replace_entities(docs, b"key").collect()}
    out = rows[1].text
    for x in find_entities(TEXT):
        assert x["mention"] not in out
    pattern = (r"Mail [a-z]{2}\.[a-z]{3}\+[a-z]@[a-z]{4}\.[a-z]{7}\.example or \+1 \((\d{3})\) (\d{3}-\d{4}), then \1-\2 from [\d.]+\. "
               r'Card \d{4} \d{4} \d{4} \d{4}\. password=[0-9a-f]{18} and token = "[0-9a-f]{16}"\. Frau (\w+) met Mr\. \w+ \3, Dr \w+ '
               r"and Госпожа [А-я]+ [А-я]+\. Version 1\.2\.3\.4\.5, year 1999-2000, 12 345 items\.")
    again = re.fullmatch(pattern, out)
    assert again, out
    assert rows[2].text.startswith(f"Again 1-{again[1]}-{again[2]}. ") and rows[2].text.endswith(f"Frau {again[3].upper()}.")
    assert (rows[3].text, rows[4].text, rows[5].text, rows[5].replaced, rows[None].text) == (None, "", "nothing to hide " * 5000, 0, out)
    repeated = replace_entities(docs.union(docs).withColumn("doc_id", F.lit(7)), b"key").where("replaced > 0").select("text").collect()
    assert sorted(r.text for r in repeated) == sorted([out, out, out, out, rows[2].text, rows[2].text])
    assert replace_entities(docs.where("false"), b"key").count() == 0


def test_different_entities_stay_different(spark):
    names = [("female latin", f"name{i}") for i in range(60)] + [("male latin", "adrian"), ("male latin", "bruno")]
    made = assign_surrogates(spark.createDataFrame(names, "kind string, entity string"), b"key").collect()
    assert len(made) == 62 and len({r.made.lower() for r in made}) == 62
    assert not {r.made.lower() for r in made} & {n for _, n in names}


def test_surrogates_depend_on_the_key_and_keep_check_digits():
    assert surrogate(b"a", "ip", "10.2.33.4", 0) != surrogate(b"b", "ip", "10.2.33.4", 0)
    digits = surrogate(b"a", "card", "4111111111111111", 0)
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    assert poured("+1 (269) 555-3296", "1234567890", "phone") == "+1 (123) 456-7890"
