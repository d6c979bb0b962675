"""Tests for extracting descriptions and facts from page markup."""

import random
import re
import time
from datetime import date

import pytest
from pyspark.sql import functions as F

from biograft.functions import dates, markup
from biograft.operators import infoboxes, profiles
from tests.helpers import (
    assert_rows,
    make_biography,
    evaluate_expression,
    make_pages_df,
    make_people_df,
    get_physical_plan,
)


def assert_expression_results(spark, expression, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases)))) == cases
    )


def random_markup(seed, count):
    """Generate random markup strings, most of which are malformed."""
    tokens = [
        "{{",
        "}}",
        "{",
        "}",
        "[[",
        "]]",
        "[",
        "]",
        "|",
        "<",
        ">",
        "\n",
        " ",
        "a",
        "1",
        ".",
        "=",
    ]
    tokens += ["{{Infobox ", "\n}}", "[http://x", "[https://", "[[b]]", "{{c}}"]
    rng = random.Random(seed)
    return ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(count)]


def test_extracts_first_complete_infobox_in_lead(spark):
    cases = {
        "x {{Infobox a\n|k=v\n}} {{Infobox b\n}}": "{{Infobox a\n|k=v\n}}",
        "{{INFOBOX\ta\n}}": "{{INFOBOX\ta\n}}",
        "{{Infobox a\n|k={{list\n}}\n|l=w\n}}": "{{Infobox a\n|k={{list\n}}",
        "{{Infobox a\n|k=b==x\n}}": None,
        "{{Infobox_person\n}}": None,
        "{{Infobox|k=v\n}}": None,
        "{{Infobox a\n|k=v}}": None,
        "== Life ==\n{{Infobox a\n}}": None,
        "": None,
        None: None,
    }
    assert_expression_results(spark, markup.infobox, cases)


def test_titles_with_qualifier_or_padding_are_not_plain(spark):
    cases = {"A": True, "A (II) Suite": True, "A ()": True, "": True, "A (b)\n": True}
    cases |= {"A (actor)": False, "A(b)": False, " A": False, "A ": False, None: None}
    assert_expression_results(spark, markup.is_plain_title, cases)
    name_cases = {
        "A (b)": "A",
        "A (b) (c)": "A (b)",
        "A(b)": None,
        "A (b (c))": None,
        " (b)": "",
    }
    assert_expression_results(spark, markup.unqualified_name, name_cases)


def test_description_is_first_sentence_of_cleaned_lead(spark):
    cases = {
        make_biography(
            "'''A''' is a [[poet|writer]]{{cn}}[1] in <b>[[Ulm]]</b>. More."
        ): "'''A''' is a writer in Ulm.",
        "See [https://a.example the\nsite] [http://b.example]!": "See the site !",
        "Dr. Who": "Dr.",
        "A<ref>note</ref> b&amp;c?": "Anote b&amp;c?",
        "{{outer|{{inner}}}} stays.": "{{outer|}} stays.",
        "No end\n===Sub===\nHere.": "",
    }
    assert_expression_results(
        spark, lambda text: markup.extract_first_sentence(markup.lead_text(text)), cases
    )


def test_lead_and_infobox_match_reference_regexes_on_malformed_markup(spark):
    infobox_pattern = re.compile(r"\{\{infobox\s+.*?\n\}\}", re.IGNORECASE | re.DOTALL)

    def extract_lead(text):
        text = re.sub(
            r"\{\{[^{}]*\}\}", "", re.split("==[^=]", infobox_pattern.sub("", text))[0]
        )
        text = re.sub(r"\[https?://[^\s\]]+\s*([^\]]*)\]", lambda match: match[1], text)
        text = re.sub(
            r"\[\[([^\]|]+)(?:\|([^\]]+))?\]\]",
            lambda match: match[2] or match[1],
            text,
        )
        return " ".join(re.sub("<.*?>", "", re.sub(r"\[\d+\]", "", text)).split())

    texts = random_markup(1, 20_000)
    assert_expression_results(
        spark, markup.lead_text, {text: extract_lead(text) for text in texts}
    )
    assert_expression_results(
        spark,
        markup.infobox,
        {
            text: next(iter(infobox_pattern.findall(re.split("==[^=]", text)[0])), None)
            for text in texts
        },
    )


def test_templates_are_stripped_at_any_nesting_depth(spark):
    def strip_templates(text, passes=0):
        while (stripped := re.sub(r"\{\{[^{}]*\}\}", "", text)) != text:
            text, passes = stripped, passes + 1
        return text, passes

    texts = [
        "a" + "{{x" * 500 + "}}" * 500 + "b",
        "{" + "{{x}}" + "{y}" + "{{z}}" + "}",
        *random_markup(2, 3000),
    ]
    pages = make_pages_df(spark, *({"page_text": text} for text in [*texts, None]))
    expected = [
        (page_id, *strip_templates(text)) for page_id, text in enumerate(texts, 1)
    ]
    assert_rows(
        profiles.strip_templates(pages).select("page_id", "clean_text", "passes"),
        expected,
    )


def test_large_page_of_flat_templates_is_stripped_within_time_limit(spark):
    start_time = time.monotonic()
    cleaned = evaluate_expression(
        spark,
        markup.without_templates,
        ["{{a}}bcdef" * 500_000, "{{" * 500 + "}}" * 500, "{{}}"],
    )
    assert [row[:2] for row in cleaned] == [("bcdef" * 500_000, 1), ("", 500), ("", 1)]
    assert time.monotonic() - start_time < 15


@pytest.mark.parametrize(
    "opening", ["<", "[[", "[[a|", "[http://a ", "{{", "{{Infobox "]
)
def test_unclosed_delimiters_do_not_cause_excessive_backtracking(spark, opening):
    text = opening * (1_000_000 // len(opening))
    results = evaluate_expression(
        spark,
        lambda page: F.struct(F.length(markup.lead_text(page)), markup.infobox(page)),
        [text],
    )
    assert tuple(results[0]) == (len(text.strip()), None)


def test_only_valid_year_first_dates_are_normalized(spark):
    cases = {
        "1879-3-14": "1879-03-14",
        "c. [[1879]]/03/4 (age 7)": "1879-03-04",
        "2000.2.29": "2000-02-29",
    }
    unparseable = [
        "1900-02-29",
        "0000-01-01",
        "14 March 1879",
        "1985 (age 40)",
        "{{birth date|1879|3|14}}",
        "",
    ]
    cases |= dict.fromkeys(unparseable, "")
    pages = make_pages_df(
        spark,
        *(
            {"title": value, "page_text": make_biography(birth_date=value)}
            for value in cases
        ),
    )
    assert_rows(infoboxes.with_facts(pages).select("title", "born"), cases.items())


def test_infobox_values_end_at_pipe_or_newline(spark):
    cases = {
        "[[Ulm]], [[Germany]]": "Ulm, Germany",
        "[[A|b]]": "[[A",
        "A<br>B": "AB",
        "{{x}} poet ": "poet",
        "": "",
    }
    pages = make_pages_df(
        spark,
        *(
            {"title": value, "page_text": make_biography(preOccupation=value)}
            for value in cases
        ),
    )
    assert_rows(
        infoboxes.with_facts(pages).select("title", "occupation"), cases.items()
    )


def test_whole_line_parsing_recovers_values_truncated_by_basic_rules(spark):
    cases = {
        "[[Ulm|Old Ulm]],<br />[[Germany]]<ref name=a>a note</ref>": "Ulm, Germany",
        "{{hlist|[[Poet|poet]]|cook}}{{citation needed|date=May}}": "Poet, cook",
        "spy | spouse = x": "spy",
        "<!-- unknown --> |": "",
    }
    date_params = {
        "birth_date": "4 March 1879",
        "death_date": "{{Death date and age|1955|4|18|1879|3|4}}",
    }
    texts = {
        value: make_biography(preoccupation="x", occupation=value, **date_params)
        for value in cases
    }
    pages = make_pages_df(
        spark,
        *({"title": value, "page_text": text} for value, text in texts.items()),
        {"title": "A"},
    )
    profiles_df = profiles.extract_profiles(pages, facts=infoboxes.WHOLE_LINE_FACTS)
    expected = [
        (value, cleaned, "1879-03-04", "1955-04-18", "")
        for value, cleaned in cases.items()
    ]
    assert_rows(
        profiles_df.select("name", "occupation", "born", "died", "birthplace"), expected
    )


def test_profiles_are_filtered_by_curated_names_for_each_join_strategy(
    spark, join_strategy
):
    pages = make_pages_df(
        spark,
        *(
            {"title": title, "page_text": make_biography()}
            for title in [*"A" * 20, "B", "a", None]
        ),
    )
    profiles_df = profiles.extract_profiles(
        pages, make_people_df(spark, {"name": "A"}, {"name": "A"}, {"name": None})
    )
    assert_rows(profiles_df.select("page_id"), [(page_id,) for page_id in range(1, 21)])


def test_written_dates_use_first_matching_format(spark):
    cases = {
        "{{ Birth Date and age | df=y | 1879 | 3 | 14 }}": (
            "template",
            date(1879, 3, 14),
        ),
        "{{birth date|879|3|4}}": ("template", date(879, 3, 4)),
        "{{birth date|1879|2|30}} 1879-02-03": ("template", None),
        "{{birth date|1879}}": ("template", None),
        "1800-01-01 or 4 March 1879": ("day_first", date(1879, 3, 4)),
        "March 4, 1879": ("month_first", date(1879, 3, 4)),
        "31 April 1879": ("day_first", None),
        "1879. 3. 4.": ("numeric", date(1879, 3, 4)),
        "4 march 1879": ("none", None),
        "": ("none", None),
    }
    assert_expression_results(spark, dates.written_date, cases)


def test_duplicate_parameters_are_preserved_but_counted_once_in_usage(spark):
    infobox = "{{Infobox Person |inline=1\n | Name\t= A|b \n|name=\n| = skipped\n|no value\n continued = 1\n|job=\n}}"
    pages = make_pages_df(
        spark,
        {"page_text": infobox},
        {"page_text": "{{Infobox person\n}}"},
        {"page_text": None},
    )
    assert_rows(
        infoboxes.extract_parameters(pages),
        [(1, 1, "name", "A|b"), (1, 2, "name", ""), (1, 3, "job", "")],
    )
    assert_rows(
        infoboxes.summarize_parameter_usage(pages),
        [("person", "name", 1, 1, 1, 0.5), ("person", "job", 1, 0, 0, 0.0)],
    )


def test_extracts_distinct_link_targets_and_categories(spark):
    text = "[[A_b|x]] [[ A b#c]] [[C]] [[d[e]] [[Category:K|k]] [[Category:K]] [[Category:]]"
    assert_expression_results(
        spark, markup.link_targets, {text: ["A b", "C", "Category:K", "Category:"]}
    )
    assert_expression_results(spark, markup.categories, {text: ["K"]})


def test_profile_diff_covers_only_titles_in_new_dump(spark):
    old_pages = make_pages_df(
        spark,
        {
            "title": "A",
            "revision_id": 1,
            "page_text": make_biography(occupation="cook"),
        },
        {
            "title": "A",
            "revision_id": 2,
            "page_text": make_biography(occupation="poet"),
        },
        {"title": "B", "page_text": make_biography()},
        {"title": "Only old", "page_text": make_biography()},
    )
    new_pages = make_pages_df(
        spark,
        {"title": "A", "page_text": make_biography()},
        {"title": "B", "page_text": None},
        {"title": "C", "page_text": make_biography()},
        {"title": "D", "ns": "1", "page_text": make_biography()},
    )
    default_values = {
        "description": "A person.",
        "born": "",
        "occupation": "",
        "birthplace": "",
    }
    expected = [("A", "occupation", "poet", "", "changed")]
    expected += [
        ("B", field, value, None, "lost") for field, value in default_values.items()
    ]
    expected += [
        ("C", field, None, value, "gained") for field, value in default_values.items()
    ]
    assert_rows(profiles.diff_profiles(old_pages, new_pages), expected)


def test_extraction_evaluates_each_regex_once_without_python_udfs(spark):
    pages = make_pages_df(spark, {"title": "A", "page_text": make_biography()})
    plan = get_physical_plan(
        profiles.extract_profiles(pages, make_people_df(spark, {"name": "A"}))
    )
    assert plan.count("(?>.*?(?=") == 1
    assert "LeftSemi" in plan and "Python" not in plan
