"""Files the user-code jobs ship to the workers: a Python module, a shell
script and its side file.  They are shipped by path, never imported from here."""
