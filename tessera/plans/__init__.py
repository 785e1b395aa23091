"""Ready jobs: each takes ``(spark, folder)``, reads the named tables it needs
from the folder and returns a DataFrame (see ``python -m tessera.run --list``)."""
