"""Run parametrized test cases concurrently, since a single small job leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor


def run_checks_in_background(request, check):
    """Submit `check` to a thread pool for each selected test that uses the calling fixture.

    `check` takes the test's parameters. Yields the fixture value: a function that takes the same
    parameters, waits for the matching check and re-raises any exception.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {
        frozenset(test.callspec.params.items()): pool.submit(
            check, **test.callspec.params
        )
        for test in tests
    }
    yield lambda **params: futures[frozenset(params.items())].result()
    pool.shutdown(cancel_futures=True)
