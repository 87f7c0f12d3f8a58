"""lapselens: lapse early-warning analytics as Spark DataFrame jobs.

The library turns censored life-insurance policy records into a
policy-quarter panel with competing-risk labels and time-based splits,
fits train-only encoders, trains and scores class-weighted models, and
reports rare-event metrics and model drivers.  Every operator is a plain
``DataFrame -> DataFrame`` function (or a small Estimator/Model pair where
there is fitted state), so Catalyst plans the work and the cluster runs it.

Layout:

* ``sources``   - readers for raw policy exports and warehouse tables, sinks.
* ``functions`` - reusable column expressions (quarter arithmetic, JSON checks).
* ``operators`` - the building blocks: panel, ranking, metrics, features,
  models, drivers, point-in-time features, monitoring, outreach, quality.
* ``plans``     - named jobs that read a table folder and return a DataFrame.
* ``streaming`` - Structured Streaming jobs (request scoring, payment state).
"""

__version__ = "0.1.0"
