"""A pytest plugin that runs a module's Spark tests concurrently, because a single test leaves most cores idle.

A test runs serially if it is marked ``alone`` or uses a fixture that patches state, captures output or needs teardown.
"""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pytest

THREADS = 6

_FUTURE_KEY = pytest.StashKey[Future]()


def _is_independent(item: pytest.Function, name: str) -> bool:
    if name == "request":
        return False
    fixture = item._fixtureinfo.name2fixturedefs[name][-1]
    if name == "tmp_path" or fixture.scope != "function" or _is_parameter(item, name):
        return True
    has_teardown = inspect.isgeneratorfunction(fixture.func)
    return not has_teardown and all(
        _is_independent(item, dependency) for dependency in fixture.argnames
    )


def _is_parameter(item: pytest.Function, name: str) -> bool:
    return (
        item._fixtureinfo.name2fixturedefs[name][-1].func.__module__ == "_pytest.python"
    )


@pytest.fixture(scope="module", autouse=True)
def run_ahead(request, tmp_path_factory) -> None:
    @cache
    def resolve_fixture(item: pytest.Function, name: str) -> object:
        fixture = item._fixtureinfo.name2fixturedefs[name][-1]
        if _is_parameter(item, name):
            return item.callspec.params[name]
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        if fixture.scope != "function":
            return request.getfixturevalue(name)
        return fixture.func(
            *(resolve_fixture(item, dependency) for dependency in fixture.argnames)
        )

    with ThreadPoolExecutor(THREADS) as pool:
        for item in request.session.items:
            if (
                item.module is request.module
                and "spark" in item.fixturenames
                and not item.get_closest_marker("alone")
            ):
                names = item._fixtureinfo.argnames
                if all(_is_independent(item, name) for name in names):
                    item.stash[_FUTURE_KEY] = pool.submit(
                        item.function,
                        **{name: resolve_fixture(item, name) for name in names}
                    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


def pytest_configure(config: pytest.Config) -> None:
    config.addinivalue_line(
        "markers", "alone: the test looks at state that other tests would change"
    )
