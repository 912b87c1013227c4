"""Synthetic feeds and pages for tests."""

import json
from random import Random

from tests.support import SITE


def feed(*slugs: str, **columns) -> dict:
    companies = [
        {"id": index, "slug": slug, "name": slug.capitalize()}
        for index, slug in enumerate(slugs)
    ]
    return {"body": json.dumps(companies), **columns}


def listing(slug: str, *postings: str, **columns) -> dict:
    html = "<main>" + "".join(
        f'<a href="/companies/{slug}/jobs/{posting}">{posting}</a>'
        for posting in postings
    )
    return {"url": f"{SITE}/companies/{slug}/jobs", "html": html, **columns}


def make_embedded_json(
    salary: str = "$100K - $120K", school_year: str | None = "Any"
) -> str:
    fields = {
        "salaryRange": salary,
        "equityRange": "1%",
        "minExperience": "3+ years",
        "minSchoolYear": school_year,
    }
    return json.dumps({**fields, "visa": "No"}, separators=(",", ":")).replace(
        '"', "&quot;"
    )


def detail(
    slug: str, posting: str, job_id: str = "1", salary: str = "$100K - $120K", **columns
) -> dict:
    html = f"{make_embedded_json(salary)}\n<div><strong>Location</strong></div><span>Remote</span> signup_job_id={job_id}"
    return {"url": f"{SITE}/companies/{slug}/jobs/{posting}", "html": html, **columns}


def pad_page(page: dict, n_bytes: int = 400_000) -> dict:
    """Pad the page with an incompressible HTML comment so that reading its HTML shows up in bytes-read metrics."""
    return page | {
        "html": f"{page['html']}<!-- {Random(str(page)).randbytes(n_bytes).hex()} -->"
    }
