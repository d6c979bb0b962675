"""Check that each query with a SQL equivalent matches DuckDB, on both clean and edge-case tables."""

import pytest

from biograft.queries import (
    extraction,
    extraction_sql,
    indexing,
    indexing_sql,
    matching,
    matching_sql,
    merging,
    merging_sql,
    requests,
    requests_sql,
    searching,
    searching_sql,
    storage,
    storage_sql,
)
from tests.helpers import assert_matches_sql

CASES = {
    extraction.select_articles: extraction_sql.SELECTED_ARTICLES,
    extraction.match_titles: extraction_sql.MATCHED_TITLES,
    extraction.latest_page_per_title: extraction_sql.LATEST_PAGES,
    extraction.split_infobox: extraction_sql.INFOBOXES,
    extraction.describe_pages: extraction_sql.DESCRIPTIONS,
    extraction.strip_nested_templates: extraction_sql.TEXTS_WITHOUT_TEMPLATES,
    extraction.extract_birth_dates: extraction_sql.BIRTH_DATES,
    extraction.extract_written_birth_dates: extraction_sql.WRITTEN_BIRTH_DATES,
    extraction.extract_infobox_fields: extraction_sql.INFOBOX_FIELDS,
    extraction.infobox_parameters: extraction_sql.PARAMETERS,
    extraction.infobox_parameter_usage: extraction_sql.PARAMETER_USAGE,
    extraction.build_profiles: extraction_sql.PROFILES,
    extraction.extraction_funnel: extraction_sql.FUNNEL,
    extraction.profile_history: extraction_sql.FACT_HISTORY,
    merging.enrich_people: merging_sql.ENRICHED_PEOPLE,
    merging.merge_report: merging_sql.REPORT,
    merging.merge_conflicts: merging_sql.CONFLICTS,
    merging.merge_outcomes: merging_sql.OUTCOMES,
    merging.name_fanout: merging_sql.NAME_FANOUT,
    merging.people_by_occupation_and_decade: merging_sql.OCCUPATION_DECADE_COUNTS,
    matching.unmatched_people: matching_sql.UNMATCHED_PEOPLE,
    matching.match_names_folded: matching_sql.NORMALIZED_NAME_MATCHES,
    matching.disambiguate_namesakes: matching_sql.DISAMBIGUATED_MATCHES,
    matching.missing_people: matching_sql.UNCURATED_PEOPLE,
    matching.people_identity_groups: matching_sql.DUPLICATE_PEOPLE_GROUPS,
    matching.resolve_redirects: matching_sql.RESOLVED_REDIRECTS,
    matching.enrich_through_redirects: matching_sql.ENRICHED_ALIASES,
    matching.people_per_category: matching_sql.CATEGORY_COVERAGE,
    storage.export_people_tsv: storage_sql.EXPORTED_PEOPLE,
    storage.apply_page_edits: storage_sql.EDITED_PAGES,
    storage.upsert_people: storage_sql.CHANGED_PEOPLE,
    indexing.tokenize_fields: indexing_sql.TOKENS,
    indexing.term_statistics: indexing_sql.TERM_DICTIONARY,
    indexing.field_statistics: indexing_sql.FIELD_OVERVIEW,
    indexing.complete_terms: indexing_sql.COMPLETIONS,
    indexing.article_keywords: indexing_sql.KEYWORDS,
    indexing.index_article_text: indexing_sql.ARTICLE_POSTINGS,
    indexing.update_search_index: indexing_sql.UPDATED_POSTINGS,
    indexing.reindex_exported_people: indexing_sql.REINDEXED_CELLS,
    searching.search_stored_index: searching_sql.TOP_PEOPLE,
    searching.enrich_index_search: searching_sql.TOP_ENRICHED_PEOPLE,
    searching.search_required_excluded: searching_sql.TOP_REQUIRED_EXCLUDED_HITS,
    searching.search_fielded_boosted: searching_sql.TOP_FIELDED_HITS,
    searching.search_phrase: searching_sql.TOP_PHRASE_HITS,
    searching.search_wildcard: searching_sql.TOP_WILDCARD_HITS,
    searching.search_regex: searching_sql.TOP_REGEX_HITS,
    searching.search_range: searching_sql.TOP_RANGE_HITS,
    searching.search_article_text: searching_sql.TOP_ARTICLES,
    searching.search_documents_by_passage: searching_sql.TOP_PASSAGE_HITS,
    searching.explain_scores: searching_sql.SCORE_EXPLANATIONS,
    searching.search_more_like_this: searching_sql.MORE_LIKE_THIS_HITS,
    searching.count_hits: searching_sql.HIT_COUNTS,
    searching.search_facets: searching_sql.FACETS,
    searching.enrichment_search_gain: searching_sql.ENRICHMENT_GAIN,
    searching.evaluate_ranking: searching_sql.RANKING_QUALITY,
    requests.check_query_syntax: requests_sql.SYNTAX_PROBLEMS,
    requests.zero_hit_requests: requests_sql.FAILED_SEARCHES,
}


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables.folder), tables, CASES[query])
