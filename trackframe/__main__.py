from trackframe.cli import main

raise SystemExit(main())
