"""Study reports on code repositories, built from a language model's explanations of their files."""

from starmart.plans.code_study.calls import model_call_batch
from starmart.plans.code_study.corpus import corpus_scan
from starmart.plans.code_study.progress import (
    code_report_resume,
    recommended_reading_ranking,
    repository_analysis_coverage,
)
from starmart.plans.code_study.prompts import analysis_requests
from starmart.plans.code_study.report import code_report_build
from starmart.plans.code_study.responses import (
    response_analyses,
    response_heading_sections,
    response_json_analyses,
    response_schema_check,
)
from starmart.plans.code_study.study import code_report_from_calls

__all__ = [
    "analysis_requests",
    "code_report_build",
    "code_report_from_calls",
    "code_report_resume",
    "corpus_scan",
    "model_call_batch",
    "recommended_reading_ranking",
    "repository_analysis_coverage",
    "response_analyses",
    "response_heading_sections",
    "response_json_analyses",
    "response_schema_check",
]
