"""genmart: a Spark-native mart for monthly electricity generation statistics.

The feed publishes a cube of net generation (MWh) by area, class of producer and
type of generation, with the totals of each axis embedded in the same rows. The
package turns landed deliveries into the current cube, removes the embedded totals,
gates the result on data quality, stores a star schema and answers the dashboard
and analysis queries, all as lazy DataFrame plans that Catalyst optimises.
"""

from genmart.spec import Spec, DEFAULT_SPEC

__all__ = ["Spec", "DEFAULT_SPEC"]
