"""A pytest plugin that runs each module's Spark tests concurrently in the shared session.

A single test is a long sequence of small Spark jobs that leaves most cores idle. A test runs serially
if it is marked ``alone`` or uses any fixture that is not listed below.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tillroll.sources.folders import generate_unique_name

_SHARED_FIXTURES = {"spark", "data_sets", "small", "medium", "tidy", "messy", "empty"}
_PER_TEST_FIXTURES = {"tmp_path", "schema"}


class ConcurrentTestRunner:
    """Run a module's eligible tests in a thread pool when pytest reaches the first, then report each result in order."""

    def __init__(self) -> None:
        self._outcomes: dict[pytest.Function, Future] = {}

    @pytest.hookimpl(tryfirst=True)
    def pytest_pyfunc_call(self, pyfuncitem: pytest.Function) -> bool | None:
        if not _can_run_concurrently(pyfuncitem):
            return None
        if pyfuncitem not in self._outcomes:
            tests = [
                test
                for test in pyfuncitem.session.items
                if test.path == pyfuncitem.path and _can_run_concurrently(test)
            ]
            with ThreadPoolExecutor(min(os.cpu_count(), 8)) as pool:
                for test in tests:
                    self._outcomes[test] = pool.submit(
                        test.obj, **_resolve_arguments(test, pyfuncitem._request)
                    )
        self._outcomes[pyfuncitem].result()
        return True


def _get_parameters(test: pytest.Function) -> dict:
    return test.callspec.params if hasattr(test, "callspec") else {}


def _get_fixture_names(test: pytest.Function) -> set[str]:
    return inspect.signature(test.obj).parameters.keys() - _get_parameters(test).keys()


def _can_run_concurrently(test: pytest.Function) -> bool:
    return {"spark"} <= _get_fixture_names(
        test
    ) <= _SHARED_FIXTURES | _PER_TEST_FIXTURES and not test.get_closest_marker("alone")


def _resolve_arguments(test: pytest.Function, request: pytest.FixtureRequest) -> dict:
    per_test = {
        "tmp_path": request.getfixturevalue("tmp_path_factory").mktemp("test"),
        "schema": generate_unique_name("test"),
    }
    fixtures = {
        name: per_test[name] if name in per_test else request.getfixturevalue(name)
        for name in _get_fixture_names(test)
    }
    return {**fixtures, **_get_parameters(test)}
