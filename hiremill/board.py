"""Site-specific configuration for extracting data from the crawled job board."""

from dataclasses import dataclass


@dataclass(frozen=True)
class JobBoard:
    """URLs and HTML identifiers of a job board. Pass a custom instance to parse a different site."""

    site_url: str = "https://jobs.example.com"
    apply_url: str = "https://apply.example.com/jobs/"
    card_class: str = "job"
    title_class: str = "job-title"
    job_id_parameter: str = "signup_job_id"
    location_label: str = "Location"
    job_type_label: str = "Job Type"
    description_prefix: str = "Job Description"


DEFAULT_BOARD = JobBoard()
