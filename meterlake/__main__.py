from meterlake.cli import main

raise SystemExit(main())
