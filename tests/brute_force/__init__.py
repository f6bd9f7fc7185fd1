"""Brute-force reference implementations that compute each job's expected result in plain Python."""

from tests.brute_force import bus, files, lab

EXPECTED = {
    name: function
    for module in (bus, files, lab)
    for name, function in vars(module).items()
    if getattr(function, "__module__", None) == module.__name__
    and not name.startswith("_")
}
