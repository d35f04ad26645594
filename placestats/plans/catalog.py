"""Every ready-made job by name, for the command line and for tests."""

from __future__ import annotations

from placestats.plans import analysis_jobs, jobs, text_jobs


def _public(module) -> dict:
    return {name: fn for name, fn in vars(module).items()
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__}


JOBS = {**_public(jobs), **_public(text_jobs), **_public(analysis_jobs)}
