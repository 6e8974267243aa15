"""External scripts that jobs run as stages (see ``operators.user.run_script``)."""
