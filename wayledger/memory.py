"""Limit the driver's memory footprint over a long series of jobs."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

_INVOKE_TYPES = (
    "javax.management.ObjectName",
    "java.lang.String",
    "[Ljava.lang.Object;",
    "[Ljava.lang.String;",
)

_log = logging.getLogger(__name__)


def release_freed_memory(spark: SparkSession) -> bool:
    """Ask the driver JVM to release freed native memory to the OS, and return True on success.

    After planning and compiling hundreds of stages, the C allocator retains freed memory that still
    counts against a container's limit. Equivalent to `jcmd <pid> System.trim_native_heap`.
    """
    java = spark._jvm.java
    management = spark._jvm.javax.management
    new_array = spark.sparkContext._gateway.new_array
    load_class = java.lang.Class.forName
    param_types = new_array(java.lang.Class, 4)
    args = new_array(java.lang.Object, 4)
    for index, class_name in enumerate(_INVOKE_TYPES):
        param_types[index] = load_class(class_name)
    args[0] = management.ObjectName("com.sun.management:type=DiagnosticCommand")
    args[1] = "systemTrimNativeHeap"
    # Py4J would resolve the method on the implementing class, but only the interface is public.
    invoke_method = load_class("javax.management.MBeanServer").getMethod(
        "invoke", param_types
    )
    try:
        invoke_method.invoke(
            java.lang.management.ManagementFactory.getPlatformMBeanServer(), args
        )
    except Py4JError as exc:
        _log.debug("this JVM keeps its freed memory: %s", exc)
        return False
    return True
